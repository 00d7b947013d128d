"""Where a regular expression matches, with built-in Spark functions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


#: Pieces placed by one fold. A fold copies what it has at every step, so long arrays are folded in blocks.
BLOCK = 256


def in_blocks(pieces: Column) -> Column:
    """Blocks of pieces as (at, spans): the length of the block, and its spans counted from its start."""
    span = "array<struct<start:int,end:int,found:string>>"

    def placed(block: Column) -> Column:
        return F.aggregate(
            block, F.struct(F.lit(0).alias("at"), F.array().cast(span).alias("spans")),
            lambda so_far, piece: F.struct(
                (so_far["at"] + piece["gap"] + piece["size"]).alias("at"),
                F.array_append(so_far["spans"], F.struct(
                    (so_far["at"] + piece["gap"]).alias("start"),
                    (so_far["at"] + piece["gap"] + piece["size"]).alias("end"),
                    piece["found"].alias("found"))).cast(span).alias("spans")))

    # An array of one value binds it to a name, so that it is not computed again for every block.
    return F.transform(F.array(pieces), lambda bound: F.transform(
        F.sequence(F.lit(0), F.floor(F.size(bound) / BLOCK).cast("int")),
        lambda nth: placed(F.slice(bound, nth * BLOCK + 1, F.lit(BLOCK)))))[0]


def block_starts(blocks: Column) -> Column:
    """Where each block starts: the lengths of all blocks before it, added up."""
    return F.aggregate(
        blocks, F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts")),
        lambda so_far, block: F.struct((so_far["at"] + block["at"]).alias("at"),
                                       F.array_append(so_far["starts"], so_far["at"]).alias("starts")))["starts"]


def match_spans(text: Column, pattern: str, group: int = 0) -> Column:
    """Leftmost non-overlapping matches as an array of (start, end, found).

    Positions are code points, ``end`` is exclusive and ``found`` is the text
    of ``group``. Spark has no function for positions, but the pieces that
    ``split`` leaves between the matches give them: a match starts where all
    earlier pieces and matches end. Null or no match gives an empty array.
    """
    gaps = F.transform(F.split(text, pattern, -1), F.char_length)
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    pieces = F.zip_with(F.slice(gaps, 1, F.size(whole)), F.arrays_zip(whole.alias("whole"), found.alias("found")),
                        lambda gap, match: F.struct(gap.alias("gap"), F.char_length(match["whole"]).alias("size"),
                                                    match["found"].alias("found")))
    span = "array<struct<start:int,end:int,found:string>>"
    placed = F.flatten(F.transform(F.array(in_blocks(pieces)), lambda blocks: F.zip_with(
        blocks, block_starts(blocks), lambda block, start: F.transform(block["spans"], lambda one: F.struct(
            (start + one["start"]).alias("start"), (start + one["end"]).alias("end"), one["found"].alias("found")))))[0])
    return F.when(text.rlike(pattern), placed.cast(span)).otherwise(F.array().cast(span))
