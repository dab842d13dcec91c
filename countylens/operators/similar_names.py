"""Similarity join of names on their three-character sequences.

Names and candidates are dealt into blocks, and every two blocks that can hold
a pair meet in one task.  From there only each name's best candidates go on, so
neither memory nor shuffles hold the pairs, whose number is the product of both.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from countylens.functions import fold_case
from countylens.operators.ranking import rank_within

#: Names, or candidates, in one block.
BLOCK = 8192


def trigrams(name: str) -> F.Column:
    """The distinct three-character sequences of a name, ignoring case.

    Two spaces before and one after it give its beginning more weight than its end.
    """
    padded = F.concat(F.lit("  "), fold_case(name), F.lit(" "))
    starts = F.sequence(F.lit(1), F.length(padded) - 2)
    return F.array_distinct(F.transform(starts, lambda i: F.substring(padded, i, F.lit(3))))


def _best_in_block(names: pa.Table, candidates: pa.Table, least: float, k: int) -> pa.Table:
    """Each name's ``k`` most similar candidates; the first column of both tables is the key, ``_grams`` the sequences."""
    key, candidate_key = names.column_names[0], candidates.column_names[0]
    # In this order, the first of several equally similar candidates has the smallest key.
    candidates = candidates.take(pc.sort_indices(candidates, [(candidate_key, "ascending")], null_placement="at_start"))
    sizes = [pc.list_value_length(t["_grams"]).to_numpy() for t in (names, candidates)]
    grams = pa.chunked_array([c for t in (names, candidates) for c in pc.list_flatten(t["_grams"]).chunks], pa.string())
    ids = grams.combine_chunks().dictionary_encode().indices.to_numpy()
    asked, held = np.split(ids, [sizes[0].sum()])
    holders = np.repeat(np.arange(len(candidates)), sizes[1])[np.argsort(held, kind="stable")]
    holders = np.split(holders, np.cumsum(np.bincount(held, minlength=ids.max(initial=0) + 1)))
    found = []
    for i, own in enumerate(np.split(asked, np.cumsum(sizes[0])[:-1]) if len(candidates) else ()):
        shared = np.bincount(np.concatenate([holders[g] for g in own]), minlength=len(candidates))
        similarity = shared / (len(own) + sizes[1] - shared)
        for _ in range(min(k, len(candidates))):
            best = similarity.argmax()
            if similarity[best] < least:
                break
            found.append((i, best, similarity[best]))
            similarity[best] = -1
    at, best, similarity = zip(*found, strict=True) if found else ((), (), ())
    return pa.table({key: names[key].take(pa.array(at, pa.int64())), candidate_key: candidates[candidate_key].take(pa.array(best, pa.int64())),
                     "similarity": pa.array(similarity, pa.float64())})


def most_similar_names(names: DataFrame, candidates: DataFrame, key: str, candidate_key: str, within: Sequence[str],
                       least: float = 0.2, k: int = 3, block: int = BLOCK) -> DataFrame:
    """The ``k`` candidates most similar to each name, at least ``least`` similar.

    Both tables hold a unique key, ``name`` and the columns ``within``, in which
    a name and its candidates agree.  Similarity is the number of sequences in
    both names over the number in either; ``least`` is above 0.  Ties go to the
    smaller candidate key.  A task compares about ``block`` names with as many
    candidates.
    """
    names, candidates = names.dropna(subset=["name", *within]), candidates.dropna(subset=["name", *within])
    blocks = F.ceil(F.count("*") / block)
    groups = names.groupBy(*within).agg(blocks.alias("_rows")).join(
        candidates.groupBy(*within).agg(blocks.alias("_columns")), [*within])

    def dealt(rows: DataFrame, of: str, own: str, other: str) -> DataFrame:
        nth, every = F.pmod(F.xxhash64(of), own), F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))
        # The aliases keep the two sides apart when one table was made from the other.
        return rows.join(groups, [*within]).select(
            of, trigrams("name").alias("_grams"), *[F.col(c).alias(c) for c in within], nth.alias(own), every.alias(other),
        ).groupBy(*within, "_rows", "_columns")

    best = StructType([names.schema[key], candidates.schema[candidate_key], StructField("similarity", DoubleType())])
    found = dealt(names, key, "_rows", "_columns").cogroup(dealt(candidates, candidate_key, "_columns", "_rows")).applyInArrow(
        lambda a, b: _best_in_block(a, b, least, k), best)
    return rank_within(found, [key], [F.col("similarity").desc(), F.col(candidate_key)]).filter(F.col("rank") <= k)
