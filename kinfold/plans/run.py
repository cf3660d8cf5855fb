"""Build catalog models from a directory of raw tables."""

import logging
import time
from collections import Counter
from collections.abc import Callable, Collection, Mapping
from concurrent.futures import FIRST_COMPLETED, wait
from dataclasses import dataclass, field
from datetime import date
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame

from kinfold.concurrency import JobPool
from kinfold.ingest.audit import LoadRun
from kinfold.ingest.landing import RawTableCatalog, ArrivalWindow
from kinfold.plans.catalog import AS_OF, BRONZE, MODELS, OFFER, SPARK, Model
from kinfold.plans.warehouse import Warehouse
from kinfold.storage.scratch import stage
from kinfold.storage.table import WRITE_OPTIONS

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class PipelineRun:
    """A single pipeline run from the raw tables in `input_dir` into a warehouse.

    Tables already written under this run ID are read instead of rebuilt, which makes an
    interrupted run resumable. A failed model is retried up to `retries` times. Raw log tables are
    filtered to rows that arrived within `period`. If `input_dir` is None, the existing bronze
    tables are used, regardless of which run loaded them.
    """

    warehouse: Warehouse
    input_dir: str | None
    as_of: date
    load: LoadRun = field(default_factory=LoadRun)
    retries: int = 0
    retry_pause_seconds: float = 0
    period: ArrivalWindow = ArrivalWindow()
    models: Mapping[str, Model] = field(default_factory=lambda: MODELS)

    def compute(self, *names: str) -> list[DataFrame]:
        """Return the named models as DataFrames without writing their tables."""
        return self._build(names, to_store=())

    def store(self, *names: str) -> list[DataFrame]:
        """Build and persist the named models, and return the resulting table contents."""
        return self._build(names, to_store=names)

    def _build(
        self, names: Collection[str], to_store: Collection[str]
    ) -> list[DataFrame]:
        """Build each model as soon as its inputs are ready; independent models run concurrently."""
        spark = self.warehouse.spark
        dependencies, completed = self._upstream(names)
        consumer_counts = Counter(names)
        for name in dependencies.keys() - completed:
            consumer_counts.update([*dependencies[name], *self.models[name].rereads])
        raw_catalog = RawTableCatalog(
            spark, self.input_dir, self.warehouse.path(BRONZE), self.period
        )
        results = {SPARK: spark, OFFER: raw_catalog, AS_OF: self.as_of}

        def build_model(name: str) -> DataFrame:
            if name in completed:
                return self.warehouse.read(name)
            model = self.models[name]
            spark.sparkContext.setJobDescription(name)
            inputs = [results[input_name] for input_name in model.inputs]
            if (
                model.follows_log
                and name in to_store
                and model.inputs[0] in {*completed, *to_store}
            ):
                log_table, target_table = map(
                    self.warehouse.table, (model.inputs[0], name)
                )
                inputs = [log_table.written_after(target_table.label())]
            df = model.build(*inputs)
            if name in to_store:
                model.save(self.warehouse.table(name), df, self.load)
                logger.info("stored %s/%s", model.layer, name)
                return self.warehouse.read(name)
            # Leave a single-consumer model in its consumer's query plan, where Spark can prune it.
            if model.is_cheap or consumer_counts[name] == 1:
                return df
            return stage(df, name, **WRITE_OPTIONS)

        sorter = TopologicalSorter(dependencies)
        sorter.prepare()
        with JobPool(spark) as pool:
            running = {}
            while sorter.is_active():
                for name in sorter.get_ready():
                    running[pool.submit(self._with_retries, build_model, name)] = name
                for future in wait(running, return_when=FIRST_COMPLETED).done:
                    name = running.pop(future)
                    results[name] = future.result()
                    sorter.done(name)
        return [results[name] for name in names]

    def _upstream(
        self, names: Collection[str]
    ) -> tuple[dict[str, list[str]], set[str]]:
        """Return the dependency graph for `names` and the models in it that are already built."""
        dependencies = {}
        completed = set()
        pending = list(names)
        while pending:
            name = pending.pop()
            if name in dependencies:
                continue
            layer = self.models[name].layer
            is_preloaded = layer == BRONZE and self.input_dir is None
            if (
                is_preloaded
                or layer
                and self.warehouse.table(name).label() == self.load.run_id
            ):
                completed.add(name)
            inputs = () if name in completed else self.models[name].inputs
            dependencies[name] = [
                input_name for input_name in inputs if input_name in self.models
            ]
            pending += dependencies[name]
        return dependencies, completed

    def _with_retries(
        self, build_model: Callable[[str], DataFrame], name: str
    ) -> DataFrame:
        for attempt in range(1, self.retries + 1):
            try:
                return build_model(name)
            except Exception:
                logger.exception(
                    "%s failed; retry %d of %d follows", name, attempt, self.retries
                )
                time.sleep(self.retry_pause_seconds)
        return build_model(name)
