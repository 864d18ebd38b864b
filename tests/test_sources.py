import os
import uuid

from tessera.sources import text

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def test_ratings_tsv_ignores_extra_fields(spark, scratch):
    path = os.path.join(scratch, "r.tsv")
    with open(path, "w") as out:
        out.write("1\t10\t4.0\t1700000000\t1700000001\n2\t11\t\t1\t2\n3\t12\t5.5\n")
    got = sorted(tuple(r) for r in text.read_ratings_tsv(spark, path).collect())
    assert got == [(1, 10, 4.0), (2, 11, None), (3, 12, 5.5)]


def test_pipe_titles_keep_text_exactly(spark, scratch):
    path = os.path.join(scratch, "f.txt")
    with open(path, "w", encoding="utf-8") as out:
        out.write('1| "Quoted, Title" (1990) |1990-01-01|u\n2||2000-01-01|u\n3|A|B (2001)||u\n1|Dup|x|u\n')
    got = sorted(tuple(r) for r in text.read_pipe_titles(spark, path).collect())
    assert got == [(1, ' "Quoted, Title" (1990) '), (1, "Dup"), (2, None), (3, "A")]
