"""Incremental refresh of all warehouse models from crash updates and centerline edits."""

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, sha2, struct, to_json

from kerbline.concurrency import side_by_side
from kerbline.incremental.baseline import Baseline
from kerbline.models.intermediate import MATCH_RADIUS, match_crashes
from kerbline.models.staging import decode_segments, stage_collisions
from kerbline.operators.dedupe import last_per_key
from kerbline.operators.key_sets import KeySet
from kerbline.operators.lineage import materialize
from kerbline.operators.spatial import line_edges, prefilter_points_near_edges
from kerbline.plans.build import get_or_build_store
from kerbline.plans.warehouse import MODELS, PUBLISHED_MODELS
from kerbline.sources.raw import read_source
from kerbline.sources.store import Replacement, TableStore

_ROW_CHANGES = "refreshed_rows"


class _ChangeFeed:
    """The latest change per key in a feed, where its ``version`` is newer than the last applied."""

    def __init__(
        self, store: TableStore, ledger_table: str, changes: DataFrame, key: str
    ):
        self._ledger, self._key = ledger_table, key
        # A later full rebuild invalidates the ledger: it uses the raw sources without any changes.
        is_current = store.has(ledger_table, store.run_of("matched_crashes"))
        versions = changes.select(key, "version")
        self._applied = store.read(ledger_table) if is_current else versions.limit(0)
        self.fresh = materialize(
            last_per_key(changes, [key], "version")
            .join(self._applied.withColumnRenamed("version", "applied"), key, "left")
            .filter("applied IS NULL OR version > applied")
        )
        self.keys = self.fresh.select(key)

    def ledger(self) -> Replacement:
        """Return the ledger replacement that records the new versions as applied."""
        unchanged = self._applied.join(self.keys, self._key, "left_anti")
        return Replacement(
            self._ledger, None, unchanged.union(self.fresh.select(self._key, "version"))
        )


def _diff_rows(
    before: DataFrame, after: DataFrame, keys: KeySet | None = None
) -> DataFrame:
    """Return distinct changed rows with their count delta as ``gain``, within ``keys`` if given."""
    deltas = before.withColumn("gain", lit(-1)).unionByName(
        after.withColumn("gain", lit(1))
    )
    if keys is not None:
        deltas = keys.rows_in(deltas)
    return (
        deltas.groupBy(*before.columns)
        .agg(F.sum("gain").alias("gain"))
        .filter("gain <> 0")
    )


def _affected_crashes(
    crashes: DataFrame, matched: DataFrame, segment_diff: DataFrame
) -> DataFrame:
    """Return the IDs of crashes whose match may change, given the segments' ``_diff_rows`` result.

    These are crashes matched to a changed segment, and crashes near a new or modified geometry.
    A segment with unchanged geometry cannot become a closer match for another segment's crash.
    """
    on_changed_segments = KeySet(segment_diff.select("segment_id")).rows_in(matched)
    new_geoms = (
        segment_diff.groupBy("segment_id", "geom")
        .agg(F.sum("gain").alias("gain"))
        .filter("gain > 0")
    )
    nearby = prefilter_points_near_edges(crashes, line_edges(new_geoms), MATCH_RADIUS)
    return on_changed_segments.select("collision_id").union(
        nearby.select("collision_id")
    )


def _apply_changes(
    store: TableStore, updates: _ChangeFeed, edits: _ChangeFeed, baseline: Baseline
) -> None:
    """Stage all models in dependency order, then commit them atomically."""
    run_id = uuid.uuid4().hex
    replacements = []
    staged = {}

    def stage(replacement: Replacement) -> None:
        replacements.append(replacement)
        staged[replacement.table] = store.stage(replacement, run_id)

    def upsert(name: str, keys: KeySet, df: DataFrame) -> None:
        stage(Replacement(name, None, keys.replaced_in(store.read(name), df)))

    def rebuild_model(name: str) -> None:
        stage(
            Replacement(
                name, None, MODELS[name].derive(*map(staged.get, MODELS[name].inputs))
            )
        )

    crash_keys = KeySet(updates.keys)
    segment_keys = KeySet(edits.keys.toDF("segment_id"))
    with side_by_side(store.spark) as submit:
        submit(stage, updates.ledger())
        submit(stage, edits.ledger())
        incoming = stage_collisions(updates.fresh.filter("NOT is_deleted"))
        submit(upsert, "stg_collisions", crash_keys, incoming)
        upsert(
            "stg_street_segments",
            segment_keys,
            decode_segments(edits.fresh.filter("NOT is_retired")),
        )
        rebuild_model("dim_street_segments")

    crashes = staged["stg_collisions"]
    segments = staged["dim_street_segments"]
    segment_diff = materialize(
        _diff_rows(store.read("dim_street_segments"), segments, segment_keys)
    )
    affected_ids = _affected_crashes(
        crashes, store.read("matched_crashes"), segment_diff
    )
    rematch_keys = KeySet(updates.keys.union(affected_ids))
    upsert(
        "matched_crashes",
        rematch_keys,
        match_crashes(rematch_keys.rows_in(crashes), segments),
    )
    with side_by_side(store.spark) as submit:
        for name in [
            n
            for n, model in MODELS.items()
            if n not in staged and model.inputs[0] in staged
        ]:
            submit(rebuild_model, name)

    # For most rematched crashes, the segment columns exposed by published models do not change.
    match_models = [
        name for name in PUBLISHED_MODELS if MODELS[name].inputs == ("matched_crashes",)
    ]
    published_cols = [
        column
        for column in segments.columns
        if any(column in staged[n].columns for n in match_models)
    ]
    snapshots = (store.read("matched_crashes"), staged["matched_crashes"])
    match_diff = _diff_rows(
        *(df.select("collision_id", *published_cols) for df in snapshots), rematch_keys
    )
    keys_by_input = {
        ("collisions",): crash_keys,
        ("stg_collisions",): crash_keys,
        ("street_segments",): segment_keys,
        ("stg_street_segments",): segment_keys,
        ("matched_crashes",): KeySet(
            updates.keys.union(match_diff.select("collision_id"))
        ),
    }

    def diff_model(name: str) -> DataFrame:
        keys = keys_by_input.get(MODELS[name].inputs)
        row_hash = sha2(to_json(struct(*staged[name].columns)), 256).alias("row")
        diff = _diff_rows(store.read(name), staged[name], keys)
        return diff.select(lit(name).alias("model"), row_hash, "gain")

    deltas = reduce(
        DataFrame.union, [diff_model(n) for n in PUBLISHED_MODELS if n in staged]
    )
    if baseline.is_open():
        combined = deltas.union(store.read(_ROW_CHANGES))
        deltas = combined.groupBy("model", "row").agg(F.sum("gain").alias("gain"))
    stage(baseline.replaced_by(deltas))
    store.commit(*replacements)


def _empty_changes(spark: SparkSession) -> DataFrame:
    return spark.range(0).selectExpr("'' AS model", "'' AS row", "id AS gain")


def refresh_warehouse(
    store: TableStore, updates: DataFrame, edits: DataFrame
) -> DataFrame:
    """Apply raw crash updates and street edits to an existing warehouse and count changed rows.

    Only updated crashes and those near a changed segment are rematched. Ledgers track the version
    applied to each crash and segment, so changes may be duplicated, late or batched arbitrarily.
    All tables are committed atomically, and an interrupted run is safe to retry.
    """
    store.finish_pending()
    updates = updates.withColumn("version", col("update_id"))
    edits = edits.withColumn("version", struct("effective_date", "edit_id"))
    feeds = (
        _ChangeFeed(store, "applied_updates", updates, "collision_id"),
        _ChangeFeed(store, "applied_edits", edits, "physicalid"),
    )
    baseline = Baseline(store, _ROW_CHANGES)
    if not all(feed.keys.isEmpty() for feed in feeds):
        _apply_changes(store, *feeds, baseline)

    row_counts = [
        store.read(n).selectExpr(f"'{n}' AS model", "count(*) AS rows")
        for n in PUBLISHED_MODELS
    ]
    return (
        reduce(DataFrame.union, row_counts)
        .unionByName(
            baseline.report(_empty_changes(store.spark)), allowMissingColumns=True
        )
        .fillna(0)
        .groupBy("model")
        .agg(
            expr("sum(rows - gain) AS rows_before"),
            expr("sum(rows) AS rows_after"),
            expr("sum(greatest(gain, 0)) AS rows_added"),
            expr("sum(greatest(-gain, 0)) AS rows_removed"),
        )
    )


def refresh_all_models(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Refresh all stored models from both change feeds and count the rows added and removed.

    The warehouse in ``target_dir`` is built first if it is missing.
    """
    feeds = (
        read_source(spark, data_dir, n)
        for n in ("collision_updates", "street_segment_edits")
    )
    return refresh_warehouse(
        get_or_build_store(spark, data_dir, target_dir, MODELS), *feeds
    )
