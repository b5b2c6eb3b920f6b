"""Deduplicate at-least-once deliveries: keep each event's first delivery and report duplicates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from changefold.frames import aggregate, first_per_key, project, sum_expressions, union
from changefold.operators.key_filter import BloomFilter
from changefold.operators.windows import group_min, add_window_columns
from changefold.spec import CATALOG, TableSpec

_LOAD_COUNTS = {
    "source_rows": "sum(deliveries)",
    "inserted_unique_events": "count(*)",
    "duplicate_event_ids": "sum(deliveries - 1)",
}
LOAD_COLUMNS = [*_LOAD_COUNTS, "duplicate_identity"]
# Spark's size limit for a single value.
LARGEST_VALUE_BYTES = 2**31 - 16


def deduplicate_deliveries(
    deliveries: DataFrame,
    spec: TableSpec = CATALOG,
    order: Sequence[str] = ("arrival_ord",),
) -> DataFrame:
    """Return the full row of each event id's first delivery, even if later duplicates differ."""
    return first_per_key(deliveries, spec.event_key, order)


def deduplicate_with_counts(
    deliveries: DataFrame,
    spec: TableSpec = CATALOG,
    repeated: BloomFilter | None = None,
) -> DataFrame:
    """Like ``deduplicate_deliveries``, but replace ``arrival_ord`` with a ``deliveries`` count.

    If ``repeated``, a Bloom filter of all duplicate ids, is given, only possible matches are
    shuffled, at the cost of reading the deliveries twice.
    """
    if repeated is not None:
        flagged = repeated.screen(deliveries)
        deduplicated = deduplicate_with_counts(
            flagged.filter("maybe_seen").drop("maybe_seen"), spec
        )
        single_deliveries = project(
            flagged.filter("NOT maybe_seen"), "*", deliveries="1L"
        )
        return union(deduplicated, single_deliveries.select(*deduplicated.columns))
    fields = [
        name
        for name in deliveries.columns
        if name not in (*spec.event_key, "arrival_ord")
    ]
    first_expr = f"min_by(struct({', '.join(fields)}), arrival_ord)"
    per_id = aggregate(
        deliveries, spec.event_key, first=first_expr, deliveries="count(*)"
    )
    return project(per_id, *spec.event_key, "first.*", "deliveries")


def delivery_counts(deliveries: DataFrame, spec: TableSpec = CATALOG) -> DataFrame:
    """Count ``deliveries`` per event id."""
    return aggregate(deliveries, spec.event_key, deliveries="count(*)")


def build_load_receipt(counts: DataFrame, spec: TableSpec = CATALOG) -> DataFrame:
    """Build each scope's load receipt from per-event ``deliveries`` counts.

    ``duplicate_event_ids`` counts redelivered rows, and ``duplicate_identity`` concatenates their
    ids with ``;``. Id ranges are sorted and concatenated in parallel; only the final concatenation
    runs in one task. The job fails if the list exceeds Spark's size limit for a single value;
    ``counts`` provides the same ids as a table.
    """
    scope = spec.scope
    duplicate_ids = project(
        counts.filter("deliveries > 1"), *scope, id=f"string({spec.event_id})"
    )
    chunks = aggregate(
        project(
            duplicate_ids.repartitionByRange(*scope, "id"),
            "*",
            id_range="spark_partition_id()",
        ),
        [*scope, "id_range"],
        chunk="struct(min(id) AS first, array_join(sort_array(collect_list(id)), ';') AS ids)",
    )
    id_list_expr = f"""IF(
        sum(octet_length(chunk.ids) + 1) > {LARGEST_VALUE_BYTES},
        raise_error('the redelivered ids are too many for one value'),
        array_join(sort_array(collect_list(chunk)).ids, ';'))"""
    partial_aggs = union(aggregate(counts, scope, **_LOAD_COUNTS), chunks)
    return aggregate(
        partial_aggs,
        scope,
        **sum_expressions(*_LOAD_COUNTS),
        duplicate_identity=id_list_expr,
    )


def summarize_redeliveries(
    deliveries: DataFrame, spec: TableSpec = CATALOG
) -> DataFrame:
    """Return delivery and batch counts, arrival range and retained batch per redelivered id."""
    per_id = aggregate(
        deliveries,
        spec.event_key,
        deliveries="count(*)",
        batches="bigint(size(collect_set(batch_id)))",
        first_arrival="min(arrival_ord)",
        last_arrival="max(arrival_ord)",
        kept_batch_id="min_by(batch_id, arrival_ord)",
    )
    return per_id.filter("deliveries > 1")


def find_conflicting_duplicates(
    deliveries: DataFrame, spec: TableSpec = CATALOG, log: DataFrame | None = None
) -> DataFrame:
    """Return duplicates that conflict with the first delivery, with the fields that differ.

    Batch differences are ignored. If the raw ``log`` is given, it is used to detect hot keys caused
    by retry storms, which avoids validating it twice.
    """
    fields = (*spec.key, "op", *spec.position[:-1], *spec.payload)
    with_first_delivery = add_window_columns(
        deliveries,
        keys=spec.event_key,
        order=["arrival_ord"],
        identity=[*spec.scope, "arrival_ord"],
        stand_in=log,
        kept=group_min(f"struct(arrival_ord, {', '.join(fields)})"),
    )
    diff_exprs = ", ".join(
        f"IF({field} <=> kept.{field}, NULL, '{field}')" for field in fields
    )
    return project(
        with_first_delivery.filter("arrival_ord > kept.arrival_ord"),
        "arrival_ord",
        *spec.event_key,
        kept_arrival="kept.arrival_ord",
        differing_fields=f"concat_ws(';', {diff_exprs})",
    ).filter("differing_fields <> ''")
