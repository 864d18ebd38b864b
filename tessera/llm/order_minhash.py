"""Fingerprints of texts by order MinHash, which follow edit distance.

A text is a sequence of pieces: words of up to twelve characters.  Longer runs and
scripts written without spaces give a piece at each character, the few characters from
there on, so an insertion changes only the pieces around it.  The k-mers of pieces are
numbered by occurrence, so repeats are told apart, and hashed into bins.
In each bin the numbered k-mers with the smallest hashes are selected and put back
into text order; a hash of that ordered tuple is the bin's part of the fingerprint.
Texts agree in a bin only when they share the selected k-mers in the same order, so
both replaced and moved passages lower the likeness.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import bind

#: Scripts that put no spaces between words (Thai to Tibetan, Burmese, Khmer, kana, Han), as
#: ranges, which match several times faster than script names; and all else but white space.
UNSPACED = r"\u0E00-\u0FFF\u1000-\u109F\u1780-\u17FF\u3041-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
SPACED = rf"[^\x20\x09-\x0D{UNSPACED}]"
#: Group 1 is a piece: a whole word, or four characters that overlap with the next piece's.
PIECE = rf"(?s)(?=((?<!{SPACED}){SPACED}{{1,12}}+(?!{SPACED})|[{UNSPACED}]{{1,4}}|{SPACED}{{4}}))(?:[{UNSPACED}]|\1(?!{SPACED})|.)"
#: Pieces in a k-mer, k-mers in a tuple, and bins (a power of two).
KMER, TUPLE, BINS = 2, 2, 64
#: Hexadecimal digits per bin; an empty bin is written in dots.
DIGITS = 4
#: A numbered k-mer is one long: 32 bits of hash above 31 bits of position.
POSITION = 31
LOW_31, LOW_32 = (1 << 31) - 1, (1 << 32) - 1
BIN_SHIFT = 63 - (BINS.bit_length() - 1)


def _packed(hashed: Column, position: Column) -> Column:
    return F.shiftleft(hashed.bitwiseAND(F.lit(LOW_32)), POSITION).bitwiseOR(position.cast("long"))


def _starts(items: Column, shift: int) -> Column:
    """Where the leading bits of a sorted array change."""
    places = F.sequence(F.lit(0), F.size(items) - 1)
    return F.filter(
        places, lambda i: (i == 0) | (F.shiftright(items[i], shift) != F.shiftright(items[F.greatest(i - 1, F.lit(0))], shift))
    )


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text: ``BINS`` groups of hexadecimal digits.  A null text counts as empty."""
    pieces = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PIECE), F.lit(1))

    def of_pieces(pieces: Column) -> Column:
        def kmer(i: Column) -> Column:
            return F.xxhash64(*[F.get(pieces, i + k) for k in range(KMER)])

        count = F.greatest(F.size(pieces) - (KMER - 1), F.lit(1))
        kmers = F.transform(F.sequence(F.lit(0), count - 1), lambda i: _packed(kmer(i), i))

        def number(items: Column) -> Column:
            def runs(starts: Column) -> Column:
                def run(start: Column, j: Column) -> Column:
                    end = F.coalesce(F.get(starts, j + 1), F.size(items)) - 1
                    return F.transform(
                        F.sequence(start, end),
                        lambda i: _packed(
                            F.xxhash64(F.shiftright(items[i], POSITION), i - start), items[i].bitwiseAND(F.lit(LOW_31))
                        ),
                    )

                return F.flatten(F.transform(starts, run))

            return bind(_starts(items, POSITION), runs)

        def sign(items: Column) -> Column:
            """Bin number and tuple hash of every bin in use."""

            def one(start: Column) -> Column:
                number = F.shiftright(items[start], BIN_SHIFT)
                least = F.filter(F.slice(items, start + 1, TUPLE), lambda x: F.shiftright(x, BIN_SHIFT) == number)
                in_order = F.sort_array(F.transform(least, lambda x: x.bitwiseAND(F.lit(LOW_31)).cast("int")))
                mixed = F.aggregate(in_order, F.lit(0).cast("long"), lambda h, i: F.xxhash64(h, kmer(i)))
                digits = F.substring(F.lpad(F.lower(F.hex(mixed)), 16, "0"), 1, DIGITS)
                return F.struct(number.cast("int").alias("bin"), digits.alias("digits"))

            return F.map_from_entries(F.transform(_starts(items, BIN_SHIFT), one))

        signs = bind(F.sort_array(bind(F.sort_array(kmers), number)), sign)
        every = F.sequence(F.lit(0), F.lit(BINS - 1))
        joined = bind(signs, lambda m: F.array_join(F.transform(every, lambda b: F.coalesce(m[b], F.lit("." * DIGITS))), ""))
        return F.when(F.size(pieces) > 0, joined).otherwise(F.lit("." * DIGITS * BINS))

    return bind(pieces, of_pieces)


def likeness(a: Column, b: Column) -> Column:
    """Share of agreeing bins among those that either text uses; 1 for two texts without words."""
    places = F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda i: i * DIGITS + 1)
    empty = F.lit("." * DIGITS)

    def part(x: Column, i: Column) -> Column:
        return F.substring(x, i, F.lit(DIGITS))

    used = F.size(F.filter(places, lambda i: (part(a, i) != empty) | (part(b, i) != empty)))
    same = F.size(F.filter(places, lambda i: (part(a, i) == part(b, i)) & (part(a, i) != empty)))
    return F.when(a == b, F.lit(1.0)).otherwise(F.coalesce(F.try_divide(same, used), F.lit(1.0)))


def with_next(docs: DataFrame, columns: list[str], parts: int) -> DataFrame:
    """``docs`` with a struct ``next`` of ``columns`` of the next row by ``doc_id``; the first follows the last.

    Null ids come first and equal ids are ordered by text.  Rows are dealt into
    ``parts`` ranges of ids.  The first row of each range also goes to the range
    before it, so every range is ordered on its own.
    """
    first_id = F.lit(-(1 << 63))
    keyed = docs.withColumn("__id", F.coalesce("doc_id", first_id))
    shares = [n / parts for n in range(1, parts)] or [0.5]
    bounds = keyed.agg(F.min("__id"), F.percentile_approx("__id", shares, 10_000)).first()
    if bounds[0] is None:
        return docs.withColumn("next", F.struct(*columns))
    lows = sorted({bounds[0], *bounds[1]})
    low = F.array(*[F.lit(x) for x in lows])
    own = F.size(F.filter(low, lambda x: x <= F.col("__id"))) - 1
    before = F.when(F.array_contains(low, F.col("__id")), F.pmod(own - 1, F.lit(len(lows))))
    places = F.array_compact(F.array(F.struct(own.alias("range"), F.lit(False).alias("guest")), F.when(before.isNotNull(), F.struct(before.alias("range"), F.lit(True).alias("guest")))))
    dealt = keyed.withColumn("__place", F.explode(places)).withColumn("__range", F.col("__place.range"))
    order = Window.partitionBy("__range").orderBy("__place.guest", "__id", "text")
    following = F.lead(F.struct(*columns)).over(order)
    dealt = dealt.repartitionById(len(lows), F.col("__range")).withColumn("next", following)
    return dealt.where("not __place.guest").drop("__id", "__place", "__range")
