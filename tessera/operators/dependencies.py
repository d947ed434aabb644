"""Find columns that determine other columns, alone or in pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir

#: About so many rows are tried first, then as many again that share their determinant values.
ROWS_TRIED_FIRST = 20_000
#: Dependent columns that one aggregate compares; the JVM compiles no aggregate of very many columns.
COMPARED_TOGETHER = 6


def column_dependencies(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Every column and minimal pair of columns that determines another column of ``df``.

    A determinant fixes a column if no two rows agree in the one and differ in the other; rows with
    NULL or NaN in a column concerned are left out. Returns ``column_a``, ``column_b`` (NULL for a
    single column), ``dependent`` and ``n_repeated``: how many determinant values two or more of the
    compared distinct rows share. Dependencies without a repeated value are not listed, and pairs
    are tried only for columns that neither of the two determines alone.

    Each candidate is first tried on some of the rows, then on a slice of its determinant's values. A
    counterexample there settles it; only what is left is checked over all rows. The first trials
    stay as small however many rows there are. Rows are reduced to one per determinant
    value before they are shuffled. Dependent values are compared by a 64-bit hash.
    """
    cols = list(cols)
    ensure_checkpoint_dir(df.sparkSession)
    rows = df.select(*cols).distinct().select(F.array(*[_text(df, c) for c in cols]).alias("v")).select(
        "v", F.transform("v", lambda text: F.when(text.isNotNull(), F.xxhash64(text))).alias("hashes")).checkpoint()
    parts = max(1, rows.count() // ROWS_TRIED_FIRST)
    # Few bytes can mean much work here, so these rows are dealt to all cores.
    some = rows.where(F.pmod(F.xxhash64("v"), F.lit(parts)) == 0) \
        .repartition(df.sparkSession.sparkContext.defaultParallelism).checkpoint()
    trials = [(some, 1), (rows, parts), (rows, 1)] if parts > 1 else [(some, 1)]
    everything = range(len(cols))
    singles = {(a, None): {d for d in everything if d != a} for a in everything}
    alone = _holding(trials, singles)
    pairs = {(a, b): {d for d in everything if d not in (a, b)
                      and d not in alone[a, None] and d not in alone[b, None]}
             for a in everything for b in everything if a < b}
    found = [(cols[a], None if b is None else cols[b], cols[d], repeated)
             for (a, b), held in (alone | _holding(trials, pairs)).items()
             for d, repeated in held.items() if repeated]
    return df.sparkSession.createDataFrame(
        found, "column_a string, column_b string, dependent string, n_repeated long")


def _text(df: DataFrame, name: str) -> Column:
    """The value as text; NULL for NaN, and one text for both zeros."""
    if dict(df.dtypes)[name] in ("float", "double"):
        return F.when(~F.isnan(name), F.when(F.col(name) == 0, "0").otherwise(F.col(name).cast("string")))
    return F.col(name).cast("string")


def _holding(trials: Sequence[tuple[DataFrame, int]], candidates: dict[tuple, set[int]],
             ) -> dict[tuple, dict[int, int]]:
    """For each determinant the columns it fixes, with the number of its repeated values.

    Trials are rows and slices of determinant values; the last one takes all of both.
    """
    left = candidates
    for rows, slices in trials:
        left = {key: wanted for key, wanted in left.items() if wanted}
        broken, repeated = _try_values(rows, left, slices) if left else ({}, {})
        left = {key: wanted - broken.get(key, set()) for key, wanted in left.items()}
    return {key: {d: repeated.get(key, {}).get(d, 0) for d in left.get(key, ())} for key in candidates}


def _try_values(rows: DataFrame, candidates: dict[tuple, set[int]], slices: int) -> tuple[dict, dict]:
    """Refuted columns and counts of repeated values, from one in ``slices`` determinant values."""
    width = COMPARED_TOGETHER
    tries = [(key, wanted[at:at + width]) for key, wanted in ((key, sorted(own)) for key, own in candidates.items())
             for at in range(0, len(wanted), width)]
    # As text, which is much faster to build than thousands of column objects.
    sets = F.expr("array(" + ", ".join(f"named_struct('set', {i}, 'a', {a}, 'b', {a if b is None else b})"
                                       for i, ((a, b), _) in enumerate(tries)) + ")")
    determinants = F.transform(sets, lambda s: F.struct(
        s.set.alias("set"), F.get("v", s.a).alias("a"), F.get("v", s.b).alias("b")))
    tried = F.filter(determinants, lambda s: s.a.isNotNull() & s.b.isNotNull()
                     & (F.pmod(F.xxhash64(s.a, s.b), F.lit(slices)) == 0))
    places = [F.expr("array(" + ", ".join(str(own[i] if i < len(own) else -1) for _, own in tries) + ")")
              for i in range(width)]
    per_value = rows.select(F.explode(tried).alias("s"), "hashes").select(
        "s.*", *[F.get("hashes", F.get(place, F.col("s.set"))).alias(f"d{i}") for i, place in enumerate(places)]) \
        .groupBy("set", "a", "b").agg(*[f(f"d{i}").alias(f"{name}{i}") for i in range(width)
                                        for name, f in (("n", F.count), ("lo", F.min), ("hi", F.max))])
    per_set = per_value.groupBy("set").agg(
        *[F.max(F.col(f"lo{i}") < F.col(f"hi{i}")).alias(f"broken{i}") for i in range(width)],
        *[F.count_if(F.col(f"n{i}") > 1).alias(f"repeated{i}") for i in range(width)]).collect()
    broken, repeated = {}, {}
    for r in per_set:
        key, own = tries[r["set"]]
        broken.setdefault(key, set()).update(d for i, d in enumerate(own) if r[f"broken{i}"])
        repeated.setdefault(key, {}).update({d: r[f"repeated{i}"] for i, d in enumerate(own)})
    return broken, repeated
