"""CNAME chain resolution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apexwatch.functions.names import normalize_name
from apexwatch.operators.common import filter_non_empty, union_all
from apexwatch.operators.joins import salted_join
from apexwatch.scratch import materialize

_TARGET_KEY = ["data_date", "target"]


def get_alias_targets(measurements: DataFrame) -> DataFrame:
    """Return the ``target`` of each alias per day, taking the minimum if several were observed."""
    cnames = measurements.filter("response_type = 'CNAME'").select(
        "data_date",
        normalize_name("response_name").alias("alias_name"),
        normalize_name("cname_name").alias("target"),
    )
    valid_cnames = filter_non_empty(filter_non_empty(cnames, "alias_name"), "target")
    return valid_cnames.groupBy("alias_name", "data_date").agg(
        F.expr("min(target) AS target")
    )


def resolve_alias_chains(alias_targets: DataFrame) -> DataFrame:
    """Resolve each alias to its final target and hop count, or flag it as a loop.

    Uses pointer jumping: each iteration replaces an unresolved alias's target with that target's own target,
    doubling the hops covered. A terminating chain has an alias at every distance from its end, so once an
    iteration resolves nothing, all remaining aliases lead into a cycle.
    """
    alias_targets = materialize(alias_targets)
    aliases = alias_targets.selectExpr(
        "data_date", "alias_name AS target", "true AS is_alias"
    )
    chains = materialize(
        salted_join(alias_targets, aliases, _TARGET_KEY, "left").selectExpr(
            *alias_targets.columns, "1L AS hops", "is_alias IS NULL AS finished"
        )
    )
    resolved = []
    while not chains.filter("finished").isEmpty():
        next_targets = union_all([*resolved, chains]).selectExpr(
            "data_date",
            "alias_name AS target",
            "target AS next_target",
            "hops AS next_hops",
            "finished",
        )
        resolved.append(chains.filter("finished"))
        chains = materialize(
            salted_join(
                chains.filter("NOT finished").drop("finished"),
                next_targets,
                _TARGET_KEY,
            ).selectExpr(
                "alias_name",
                "data_date",
                "next_target AS target",
                "hops + next_hops AS hops",
                "finished",
            )
        )
    return union_all([*resolved, chains]).selectExpr(
        "data_date",
        "alias_name",
        "if(finished, target, NULL) AS final_target",
        "int(if(finished, hops, NULL)) AS hops",
        "NOT finished AS loops",
    )
