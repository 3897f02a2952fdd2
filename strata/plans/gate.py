"""Loading sales only if they are good enough: checked after writing, before readers see them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators.quality import rule_counts
from strata.plans import silver
from strata.plans.changes import Change
from strata.plans.checks import order_date_invalid, sales_residue, sales_values_invalid
from strata.plans.pipeline import batch_time
from strata.sources.publish import current

TABLE = "crm_sales_details"


class Refused(ValueError):
    """An extract has too many rows that fail a rule."""


def load_checked_sales(spark: SparkSession, root: str, batch_id: str, raw: DataFrame,
                       limit: float) -> list[tuple[str, int, int, bool, int]]:
    """Replace the bronze and silver sales tables by an extract, unless more than the share ``limit`` of
    its rows fails one of the rules. A refused extract changes neither table, and the load log names
    the rules. An empty extract is accepted.

    Returns for every rule: name, failing rows, rows of the extract, whether it was accepted, and rows
    that readers then see in silver.
    """
    found: list = []
    try:
        with Change(spark, root, batch_id) as change:
            change.replace("bronze", TABLE, raw)
            stored = change.read("bronze", TABLE)
            change.replace("silver", TABLE, silver.silver_sales(stored, batch_time(batch_id)))
            found = (rule_counts(stored, [order_date_invalid(), sales_values_invalid()]).collect()
                     + rule_counts(change.read("silver", TABLE), [sales_residue()]).collect())
            broken = [f"{r['rule']}: {r['failing']} of {r['total']} rows" for r in found
                      if r["failing"] > limit * r["total"]]
            if broken:
                raise Refused("; ".join(broken))
        accepted = True
    except Refused:
        accepted = False
    seen = current(spark, root, "silver", TABLE)
    return [(r["rule"], r["failing"], r["total"], accepted, seen.row_count if seen else 0) for r in found]
