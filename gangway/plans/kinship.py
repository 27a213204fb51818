"""Find extended families as connected components over shared names, tickets and cabins, and report their survival."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from gangway.operators.components import (
    connected_components,
    edges_from_shared_keys,
    with_component_root,
)
from gangway.operators.frames import require_columns, union_with_source
from gangway.operators.lookup import Lookup, join_lookups
from gangway.plans.passengers import AGE_GROUPS, maiden_name, surname
from gangway.runtime import run_in_parallel, repartition_if_needed, store
from gangway.scratch import scratch_space
from gangway.sources.tables import KEY, LABEL

_REQUIRED_COLUMNS = (KEY, "full_name", "age", "ticket", "cabin")
_PERSON_COLUMNS = ("source", KEY, "surname", "maiden_name")
_FAMILY_COLUMNS = ("family_id", "members", "labelled_members", "children", "surnames")


def family_report(labelled: DataFrame, unlabelled: DataFrame, folder: str) -> DataFrame:
    """Write the ``passengers``, ``families`` and ``fates`` tables to ``folder``, and return ``passengers``.

    Two passengers from either table are linked if they share a surname or maiden name, and also a ticket or the full
    cabin string. Null and empty strings never match, and labels are not used for linking. ``family_id`` is the lowest
    passenger id in the family, so two families can share one if that id appears in both tables.
    """
    require_columns(
        labelled, (*_REQUIRED_COLUMNS, LABEL), "the labelled passenger table"
    )
    require_columns(unlabelled, _REQUIRED_COLUMNS, "the passenger table")
    spark = labelled.sparkSession
    is_child = AGE_GROUPS.label("age") == "Child"
    combined = repartition_if_needed(
        union_with_source(
            train=labelled.select(*_REQUIRED_COLUMNS, LABEL),
            score=unlabelled.select(*_REQUIRED_COLUMNS),
        )
    )
    enriched = combined.withColumns(
        {"surname": surname(), "maiden_name": maiden_name(), "is_child": is_child}
    )
    with scratch_space(spark) as scratch:
        passengers = scratch.keep(
            enriched.drop("full_name", "age").withColumn(
                "person", monotonically_increasing_id()
            )
        )
        roots = connected_components(
            edges_from_shared_keys(passengers, "person", _family_link_keys()), scratch
        )
        passengers = scratch.keep(
            with_component_root(
                passengers.drop("ticket", "cabin"), "person", roots, "family"
            )
        )
        family_lookup = Lookup.build(
            _aggregate_families(passengers), ["family"], demand="members"
        )
        tables = {
            "passengers": join_lookups(
                passengers, family_lookup, row_key="person"
            ).select(*_PERSON_COLUMNS, *_FAMILY_COLUMNS),
            "families": family_lookup.table.drop("family"),
            "fates": summarize_family_outcomes(family_lookup.table),
        }
        return run_in_parallel(
            spark,
            *(partial(store, df, f"{folder}/{name}") for name, df in tables.items()),
        )[0]


def summarize_family_outcomes(families: DataFrame) -> DataFrame:
    """Count families with at least two labelled members by size and outcome: all survived, all died, or mixed."""
    return (
        families.filter("labelled_members >= 2")
        .groupBy("members")
        .agg(
            count("*").alias("families"),
            expr("count_if(survivors = labelled_members) AS all_survived"),
            expr("count_if(survivors = 0) AS all_died"),
            expr("count_if(survivors NOT IN (0, labelled_members)) AS split"),
        )
    )


def _family_link_keys() -> Column:
    """Build an array of link keys, pairing the surname and maiden name each with the ticket and with the cabin."""

    def build_link_key(name_col: str, link_col: str) -> Column:
        fields = (
            col(name_col).alias("name"),
            lit(link_col).alias("kind"),
            col(link_col).alias("text"),
        )
        return when((col(name_col) != "") & (col(link_col) != ""), struct(*fields))

    return array(
        *(
            build_link_key(name_col, link_col)
            for name_col in ("surname", "maiden_name")
            for link_col in ("ticket", "cabin")
        )
    )


def _aggregate_families(passengers: DataFrame) -> DataFrame:
    return passengers.groupBy("family").agg(
        F.min(KEY).alias("family_id"),
        count("*").alias("members"),
        expr("count_if(source = 'train') AS labelled_members"),
        count_if("is_child").alias("children"),
        count_distinct("surname").alias("surnames"),
        count_if(col(LABEL) == 1).alias("survivors"),
    )
