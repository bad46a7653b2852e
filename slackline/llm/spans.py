"""Native span finding: pattern matches with their positions, as SQL expressions.

Spark's regular expression functions return matched strings but no positions.
``split`` and ``regexp_extract_all`` walk a text in the same way, so the lengths
of the pieces between matches and of the matches add up to every position.
Positions count code points; ends are exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK = 256


def _sums(values: Column) -> Column:
    start = F.struct(F.lit(0).cast("long").alias("total"), F.array().cast("array<long>").alias("sums"))
    return F.aggregate(
        values,
        start,
        lambda s, x: F.struct(
            (s["total"] + x).alias("total"), F.concat(s["sums"], F.array(s["total"] + x)).alias("sums")
        ),
        lambda s: s["sums"],
    )


def running_sums(values: Column) -> Column:
    """Running sums of an array of longs, block by block so that long arrays stay cheap."""
    blocks = F.transform(
        F.sequence(F.lit(0), F.floor((F.size(values) - 1) / _BLOCK).cast("int")),
        lambda b: _sums(F.slice(values, b * _BLOCK + 1, F.lit(_BLOCK))),
    )
    ends = F.transform(blocks, lambda b: F.coalesce(F.element_at(b, -1), F.lit(0).cast("long")))
    return F.flatten(
        F.zip_with(
            blocks,
            _sums(ends),
            lambda b, end: F.transform(b, lambda x: x + end - F.element_at(b, -1)),
        )
    )


def find_spans(text: Column, pattern: str, group: int = 0, before: int = 0, needs: Column | None = None) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` in ``text``.

    Returns an array of structs (start, end, hit, part, lead): the match, its
    capture group ``group`` and the last ``before`` characters that precede it.
    ``needs`` is a cheaper test that every text with a match passes.
    """
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else hits
    gaps = F.split(text, pattern, -1)
    gap_sizes = F.transform(gaps, lambda x: F.char_length(x).cast("long"))
    hit_sizes = F.transform(hits, lambda x: F.char_length(x).cast("long"))
    steps = F.zip_with(F.slice(gap_sizes, F.lit(1), F.size(hits)), hit_sizes, lambda a, b: a + b)
    found = F.transform(
        F.arrays_zip(
            running_sums(steps).alias("end"),
            hits.alias("hit"),
            parts.alias("part"),
            F.slice(gaps, F.lit(1), F.size(hits)).alias("gap"),
        ),
        lambda x: F.struct(
            (x["end"] - F.char_length(x["hit"])).alias("start"),
            x["end"].alias("end"),
            x["hit"].alias("hit"),
            x["part"].alias("part"),
            F.right(x["gap"], F.lit(before)).alias("lead"),
        ),
    )
    empty = F.array().cast("array<struct<start:bigint,end:bigint,hit:string,part:string,lead:string>>")
    worth = text.rlike(pattern) if needs is None else needs & text.rlike(pattern)
    return F.when(worth, found).otherwise(empty)


def span_list(kinds: dict[str, Column]) -> Column:
    """Spans of several kinds as one text: ``kind:start:end`` by start, then by the order given."""

    def tag(rank: int, kind: str, spans: Column) -> Column:
        return F.transform(
            spans,
            lambda x: F.struct(
                x["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), x["end"].alias("end")
            ),
        )

    tagged = F.concat(*[tag(rank, kind, spans) for rank, (kind, spans) in enumerate(kinds.items())])
    return F.array_join(
        F.transform(F.array_sort(tagged), lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ","
    )
