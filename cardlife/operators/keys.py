"""Publishing tables with their primary and foreign keys enforced.

Parents are published before their children, so a row whose parent was quarantined is itself an
orphan. A quarantined row keeps the reason.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlife.operators.quality import foreign_key_violations, primary_key_violations

#: Key of each table, and the table that each of its references points to. Parents come first.
KEYS = {
    "companies": ("company_id", {}),
    "cards": ("card_id", {"company_id": "companies"}),
    "tickets": ("ticket_id", {"company_id": "companies"}),
    "transactions": ("transaction_id", {"company_id": "companies", "card_id": "cards"}),
}
Store = Callable[[DataFrame, str], DataFrame]
ORPHAN, REPEATED = "no published parent", "id is repeated or missing"


def with_orphans_marked(rows: DataFrame, parents: dict[str, DataFrame], store: Store) -> DataFrame:
    """``rows`` with a ``reason`` where a non-null reference is not among ``parents`` (one column of unique ids each).

    References without a parent are found among the distinct ones and stored: a table that is
    small in most loads, so that joining it moves no rows.
    """
    names, orphan = rows.columns, F.lit(False)
    for column, ids in parents.items():
        used = rows.select(column).where(F.col(column).isNotNull()).distinct()
        missing = store(used.join(ids.toDF(column), column, "left_anti"), f"missing_{column}")
        rows = rows.join(missing.withColumn(f"_{column}", F.lit(True)), column, "left")
        orphan = orphan | F.col(f"_{column}").isNotNull()
    return rows.select(*names, F.when(orphan, ORPHAN).alias("reason"))


def with_repeats_marked(rows: DataFrame, key: str, store: Store) -> DataFrame:
    """``rows`` with a ``reason`` for all but one of the rows without reason that share an id.

    ``_row`` numbers the rows and must be stored with them. The lowest is kept; finding it is a
    partial aggregate, so an id that holds a large part of the rows is reduced before the shuffle.
    Only ids that repeat are stored and joined.
    """
    free = rows.where(F.col("reason").isNull() & F.col(key).isNotNull())
    ids = free.groupBy(key).agg(F.min("_row").alias("_kept"), F.count(F.lit(1)).alias("_n"))
    repeats = store(ids.where(F.col("_n") > 1).drop("_n"), "repeats")
    repeated = F.when(F.col(key).isNull() | (F.col("_row") != F.col("_kept")), REPEATED)
    marked = rows.join(repeats, key, "left").withColumn("reason", F.coalesce("reason", repeated))
    return marked.select(*[c for c in rows.columns if c != "_row"])


def enforce_keys(tables: dict[str, DataFrame], store: Store) -> DataFrame:
    """Publish ``tables`` (named as in ``KEYS``); one row per table with what became of its rows.

    ``store`` writes a table under a name and returns the stored one: ``published_<table>`` and
    ``quarantined_<table>``. The published tables are checked; a broken key there is an error.
    """
    published, reports = {}, []
    for name, (key, references) in KEYS.items():
        ids = {column: published[parent].select(KEYS[parent][0]) for column, parent in references.items()}
        own = lambda df, part, name=name: store(df, f"{part}_{name}")
        numbered = own(tables[name].withColumn("_row", F.monotonically_increasing_id()), "numbered")
        decided = own(with_repeats_marked(with_orphans_marked(numbered, ids, own), key, own), "decided")
        published[name] = store(decided.where(F.col("reason").isNull()).drop("reason"), f"published_{name}")
        store(decided.where(F.col("reason").isNotNull()), f"quarantined_{name}")
        broken = [primary_key_violations(published[name], key, name)]
        for column, parent in references.items():
            broken.append(foreign_key_violations(published[name], key, column, published[parent], KEYS[parent][0], name))
        if any(b.take(1) for b in broken):
            raise RuntimeError(f"{name}: published rows break their keys")
        reports.append(
            decided.agg(
                F.count(F.lit(1)).alias("clean_rows"),
                F.count_if(F.col("reason") == ORPHAN).alias("orphan_rows"),
                F.count_if(F.col("reason") == REPEATED).alias("surplus_rows"),
                F.count_if(F.col("reason").isNull()).alias("published_rows"),
            ).select(F.lit(name).alias("table_name"), "*")
        )
    result = reports[0]
    for report in reports[1:]:
        result = result.unionByName(report)
    return result
