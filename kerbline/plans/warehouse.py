"""The model dependency graph, and the ``Warehouse`` through which every job reads its inputs."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc, desc

from kerbline.functions.crashes import FACTOR_COLUMNS, cites_factor
from kerbline.models import intermediate, marts, reports, staging
from kerbline.operators.lineage import materialize
from kerbline.sources.raw import read_source
from kerbline.sources.store import TableStore

# Layer for unpublished tables that exist only to be reused by other models and analyses.
WORKING = "working"


@dataclass(frozen=True)
class Model:
    """A table that ``derive`` computes from ``inputs``.

    ``order`` lists the sort columns, with a ``-`` prefix for descending. ``counts_only`` builds
    an optional filter for the crashes the model needs, so the rest can skip street matching.
    ``reads`` lists the columns the model needs from the matched crashes, if it depends on them.
    """

    layer: str
    derive: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    order: tuple[str, ...] = ()
    counts_only: Callable[[], Column] | None = None
    reads: tuple[str, ...] = ()

    def in_order(self, df: DataFrame) -> DataFrame:
        """Sort ``df`` by the model's sort columns, if it has any."""
        sort_keys = [
            desc(key[1:]) if key.startswith("-") else asc(key) for key in self.order
        ]
        return df.orderBy(*sort_keys) if sort_keys else df


def _match_staged(crashes: DataFrame, segments: DataFrame) -> DataFrame:
    return intermediate.match_crashes(crashes, marts.driveable_segments(segments))


_MATCHED_CRASH_COLUMNS = ("collision_id", "lon", "lat", "segment_id")
_CASUALTY_COLUMNS = ("persons_injured", "persons_killed")

# Models are listed in topological order. Any input that is not a model is a raw source.
MODELS = {
    "stg_collisions": Model("staging", staging.stage_collisions, ("collisions",)),
    "stg_street_segments": Model(
        "staging", staging.stage_segments, ("street_segments",)
    ),
    "stg_pavement": Model("staging", staging.stage_pavement, ("pavement_ratings",)),
    "dim_street_segments": Model(
        "marts", marts.driveable_segments, ("stg_street_segments",)
    ),
    "matched_crashes": Model(
        WORKING, _match_staged, ("stg_collisions", "stg_street_segments")
    ),
    "int_collisions_geocoded": Model(
        "intermediate",
        intermediate.crash_matches,
        ("matched_crashes",),
        reads=(*_MATCHED_CRASH_COLUMNS, "roadway_type"),
    ),
    "int_crash_factors_unpivoted": Model(
        "intermediate", intermediate.unpivot_factors, ("stg_collisions",)
    ),
    "dim_intersections": Model("marts", marts.intersections, ("dim_street_segments",)),
    "fct_crashes_enriched": Model(
        "marts",
        marts.crash_facts,
        ("matched_crashes",),
        reads=(*_MATCHED_CRASH_COLUMNS, "crash_date", "crash_time", *_CASUALTY_COLUMNS),
    ),
    "fct_crash_factors": Model("marts", marts.crash_factors, ("stg_collisions",)),
    "rpt_dangerous_corridors": Model(
        "reports",
        reports.dangerous_corridors,
        ("matched_crashes", "dim_street_segments"),
        order=(
            "-total_severity_score",
            "segment_id",
            "factor_rank",
            "contributing_factor",
        ),
        counts_only=cites_factor,
        reads=("segment_id", *FACTOR_COLUMNS, *_CASUALTY_COLUMNS),
    ),
    "rpt_factor_contributions": Model(
        "reports",
        reports.factor_contributions,
        ("matched_crashes", "dim_street_segments"),
        order=(
            "attribute_name",
            "-rate_ratio",
            "attribute_value",
            "contributing_factor",
        ),
        counts_only=cites_factor,
        reads=(*reports.DESIGN_COLUMNS, *FACTOR_COLUMNS, *_CASUALTY_COLUMNS),
    ),
}
PUBLISHED_MODELS = tuple(
    name for name, model in MODELS.items() if model.layer != WORKING
)


def with_ancestors(names: Iterable[str]) -> list[str]:
    """Return the named models and all their upstream models, in topological order."""
    required = set(names)
    if unknown := required - MODELS.keys():
        raise ValueError(f"There are no models named {sorted(unknown)}")
    for name in reversed(MODELS):
        if name in required:
            required.update(MODELS[name].inputs)
    return [name for name in MODELS if name in required]


def is_built(store: TableStore, name: str) -> bool:
    """Return whether a model is stored and can be read.

    A working table is never written on its own, so it becomes stale as soon as another run
    overwrites one of its upstream models.
    """
    tables = with_ancestors([name]) if MODELS[name].layer == WORKING else [name]
    return all(store.has(table, store.run_of(name)) for table in tables)


class Warehouse:
    """Provides access by name to the sources and models in a data folder.

    Built models are read from the folder. Other models are derived from the raw sources on demand,
    so every job can run against either a built warehouse or the raw sources alone.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._store = TableStore(spark, folder)
        self._tables: dict[str, DataFrame] = {}
        self._materialized: set[str] = set()

    def _is_computed(self, name: str) -> bool:
        return name in self._materialized or is_built(self._store, name)

    def table(self, name: str) -> DataFrame:
        """Return the raw source or model with the given name."""
        if name not in self._tables:
            if name not in MODELS:
                self._tables[name] = read_source(
                    self._store.spark, self._store.folder, name
                )
            elif is_built(self._store, name):
                self._tables[name] = self._store.read(name)
            else:
                self._tables[name] = self.derive(name)
        return self._tables[name]

    def derive(self, name: str) -> DataFrame:
        """Compute a model from its inputs, even if it is stored."""
        model = MODELS[name]

        def load_input(input_name: str) -> DataFrame:
            if input_name == "matched_crashes" and model.counts_only:
                return self.crashes_where(model.counts_only())
            return self.table(input_name)

        return model.derive(*map(load_input, model.inputs))

    def create_views(self) -> None:
        """Register each built model as a temporary view of the same name, for use in Spark SQL."""
        for name in filter(self._store.has, MODELS):
            self.table(name).createOrReplaceTempView(name)

    def compute_once(self, *names: str) -> None:
        """Materialize models that are not stored and are about to be read several times."""
        for name in names:
            if not self._is_computed(name):
                self._tables[name] = materialize(self.table(name))
                self._materialized.add(name)

    def match_once(self, *names: str) -> None:
        """Run street matching once and share the result across the named models.

        Columns that none of the models read are pruned from the match and are not materialized.
        """
        models = {
            name: MODELS[name]
            for name in names
            if MODELS[name].reads and not self._is_computed(name)
        }
        if not models or self._is_computed("matched_crashes"):
            return
        columns = dict.fromkeys(
            column for model in models.values() for column in model.reads
        )
        matched = materialize(
            self._crashes_for(models.values()).select(*columns), "zstd"
        )
        for name, model in models.items():
            inputs = (
                matched if n == "matched_crashes" else self.table(n)
                for n in model.inputs
            )
            self._tables[name] = model.derive(*inputs)

    def _crashes_for(self, models: Iterable[Model]) -> DataFrame:
        """Return the matched crashes needed by at least one of the models."""
        conditions = dict.fromkeys(model.counts_only for model in models)
        if None in conditions:
            return self.crashes
        return self.crashes_where(
            reduce(or_, (condition() for condition in conditions))
        )

    @property
    def segments(self) -> DataFrame:
        """The driveable segments."""
        return self.table("dim_street_segments")

    @property
    def crashes(self) -> DataFrame:
        """The matched crashes, with their segments' attributes."""
        return self.table("matched_crashes")

    def crashes_where(self, condition: Column) -> DataFrame:
        """Return the matched crashes filtered by a condition on date, casualties or factors.

        Spark cannot push a predicate down through the nearest-segment selection, so the filter is
        applied before matching unless the match is already computed.
        """
        if self._is_computed("matched_crashes"):
            return self.crashes.filter(condition)
        filtered_crashes = self.table("stg_collisions").filter(condition)
        return _match_staged(filtered_crashes, self.table("stg_street_segments"))

    @property
    def segment_harm(self) -> DataFrame:
        """The driveable segments with their length and crash totals."""
        return marts.segment_harm(self.segments, self.crashes)
