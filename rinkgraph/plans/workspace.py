"""A workspace: the pipeline stages over one folder of input tables.

Stages are built lazily and materialized once as Parquet under a fresh run
folder in the session's checkpoint root (a shared folder on a cluster), so
later stages and queries read a pruned, written table instead of recomputing
the lineage, and a lost executor only costs the tasks of the current stage.
"""

from __future__ import annotations

import logging
import uuid
from functools import cached_property

from pyspark.ml import PipelineModel

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rinkgraph.functions.rdf import TRIPLE_COLUMNS
from rinkgraph.operators import extract, linking, predict, triples
from rinkgraph.session import new_run_dir
from rinkgraph.sources import entity_cache as ec
from rinkgraph.sources import pages
from rinkgraph.sources.graph_store import BASE_PART, persist_graph, read_graph, write_graph
from rinkgraph.sources.raw import MissingInputError, player_records, read_table, season_records
from rinkgraph.vocab import DEFAULT_KB, DEFAULT_VOCAB, KnowledgeBaseVocabulary, Vocabulary

log = logging.getLogger("rinkgraph")

TABLES = ("player_dim", "player_stats", "entity_cache", "kb_triples", "kb_pages")


class Workspace:
    """Inputs, run folder and memoized stages of one pipeline run.

    ``cache_dir`` keeps the entity cache beyond the run: a later session that
    names the same folder links against it without building it again.
    """

    def __init__(self, spark: SparkSession, tables_dir: str | None = None, work_dir: str | None = None,
                 inputs: dict[str, str] | None = None, vocab: Vocabulary = DEFAULT_VOCAB,
                 kb: KnowledgeBaseVocabulary = DEFAULT_KB, fuzzy: bool = False, cache_dir: str | None = None):
        self.spark = spark
        self.tables_dir = tables_dir.rstrip("/") if tables_dir else None
        self.inputs = dict(inputs or {})
        self.vocab = vocab
        self.kb = kb
        self.fuzzy = fuzzy
        self.cache_dir = cache_dir
        self.work_dir = (work_dir or new_run_dir(spark, "run")).rstrip("/")
        self.player_obs = Observation("player_records")
        self.season_obs = Observation("season_records")
        self.page_obs = Observation("result_pages")

    # ------------------------------------------------------------ inputs
    def path(self, name: str) -> str:
        if name in self.inputs:
            return self.inputs[name]
        if self.tables_dir is None:
            raise MissingInputError(f"no path given for input table {name}")
        return f"{self.tables_dir}/{name}.parquet"

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name))

    def has(self, name: str) -> bool:
        try:
            self.raw(name)
            return True
        except MissingInputError:
            return False

    @cached_property
    def players(self) -> DataFrame:
        """Typed player records, cleaned once and staged (rejected rows counted in ``player_obs``)."""
        return self.materialize(player_records(self.raw("player_dim"), self.player_obs), "players")

    @cached_property
    def seasons(self) -> DataFrame:
        """Typed season lines, cleaned once and staged (rejected rows counted in ``season_obs``)."""
        return self.materialize(season_records(self.raw("player_stats"), self.season_obs), "seasons")

    def stage_path(self, name: str) -> str:
        return f"{self.work_dir}/{name}"

    def attempt_path(self, name: str) -> str:
        """A folder of its own for each attempt, so that a stage or export can be repeated."""
        return f"{self.stage_path(name)}-{uuid.uuid4().hex[:8]}"

    def materialize(self, df: DataFrame, name: str) -> DataFrame:
        """Write a stage once and read it back; each attempt writes a folder of its own."""
        path = self.attempt_path(name)
        df.write.option("compression", "zstd").parquet(path)
        return self.spark.read.parquet(path)

    # ------------------------------------------------------------ graph
    @cached_property
    def graph_path(self) -> str:
        """The folder of the graph, with the base graph written as its first part."""
        path = self.attempt_path("graph")
        write_graph(triples.base_graph(self.spark, self.players, self.raw("player_stats"), self.seasons, self.vocab), path)
        log.info("base graph written; player rows %s, season rows %s", self.player_obs.get, self.season_obs.get)
        return path

    @cached_property
    def base_graph(self) -> DataFrame:
        """The base graph, written partitioned by predicate and reopened."""
        return read_graph(self.spark, self.graph_path)

    # ------------------------------------------------------------ entities
    @cached_property
    def entity_store(self) -> ec.EntityCacheStore:
        return ec.EntityCacheStore(self.spark, self.cache_dir or self.stage_path("entity_cache"))

    @cached_property
    def entities(self) -> DataFrame:
        """Typed entity records: the cache saved in ``cache_dir`` or given as a table, else built from the knowledge base."""
        if self.cache_dir and self.entity_store.exists():
            return self.entity_store.load()
        if self.has("entity_cache"):
            return ec.entity_records(self.raw("entity_cache"))
        if self.entity_store.exists():
            return self.entity_store.load()
        return self.entities_from_triples

    @cached_property
    def entities_from_triples(self) -> DataFrame:
        """Entity records consolidated from the knowledge-base statements, saved as a cache snapshot."""
        records = extract.entity_records_from_triples(self.raw("kb_triples"), self.kb)
        self.entity_store.save(records)
        return self.entity_store.load()

    @cached_property
    def page_bindings(self) -> DataFrame:
        """The bindings of the newest readable fetch of each page; unreadable fetches are reported."""
        bindings = self.materialize(pages.parse_result_pages(self.raw("kb_pages"), self.page_obs), "page_bindings")
        log.warning("result pages: %s", self.page_obs.get)
        return bindings

    @cached_property
    def entities_from_pages(self) -> DataFrame:
        """Entity records decoded from the saved result pages, saved as a cache snapshot."""
        records = pages.entity_records_from_pages(self.page_bindings, self.kb)
        store = ec.EntityCacheStore(self.spark, self.stage_path("entity_cache_from_pages"))
        store.save(records)
        return store.load()

    @cached_property
    def best_names(self) -> DataFrame:
        """The best entity by name for players without an id match; every name pair is scored once."""
        by_id = linking.id_matches(self.players, self.entities)
        candidates = linking.birthday_pairs(self.raw("player_dim"), by_id, self.entities)
        return self.materialize(linking.best_name_match(candidates), "best_names")

    @cached_property
    def matches(self) -> DataFrame:
        """Linking result, one row per matched player, with the entity's teams."""
        m = linking.link_entities(self.players, self.raw("player_dim"), self.entities, self.best_names if self.fuzzy else None)
        return self.materialize(m, "matches_fuzzy" if self.fuzzy else "matches")

    @cached_property
    def enrichment_graph(self) -> DataFrame:
        g = triples.link_triples(self.matches, self.vocab).unionByName(
            triples.membership_triples(self.matches, self.vocab)).distinct()
        return persist_graph(g, self.attempt_path("enrichment_graph"))

    @cached_property
    def merged_graph(self) -> DataFrame:
        """Set union of the base and enrichment graphs, written as one table.

        Both inputs are sets, so the enrichment triples that the base lacks are
        written as a further part of the base graph's table.  To find them, the
        anti-join reads just the base triples with subjects and predicates that
        the enrichment uses.  Without season lines there is no base graph, and
        without entities no enrichment: then the other one is the answer and
        nothing is merged.
        """
        if not self.has("player_stats"):
            return self.enrichment_graph
        if not (self.has("entity_cache") or self.has("kb_triples") or self.entity_store.exists()):
            return self.base_graph
        enr = self.enrichment_graph
        overlap = self.base_graph.where(triples.may_be_enrichment(self.vocab))
        cond = [enr[c].eqNullSafe(overlap[c]) for c in TRIPLE_COLUMNS]
        part = f"enrichment-{uuid.uuid4().hex[:8]}"
        write_graph(enr.join(overlap, cond, "left_anti"), self.graph_path, part)
        return read_graph(self.spark, self.graph_path, (BASE_PART, part))

    @cached_property
    def refreshed(self) -> Workspace:
        """The same inputs linked against the entity cache as renewed from the saved result pages.

        The renewed records become the current snapshot of ``cache_dir``, which
        later runs read; without one they stay with this run.
        """
        folder = self.cache_dir or self.stage_path("refreshed_entity_cache")
        ec.refresh(ec.EntityCacheStore(self.spark, folder), self.entities, self.entities_from_pages)
        return RelinkedWorkspace(self, folder)

    # ------------------------------------------------------------ prediction
    @cached_property
    def career_nodes(self) -> DataFrame:
        """What the features of any cutoff need of the stat nodes, read from the graph once."""
        return self.materialize(predict.career_nodes(self.base_graph, self.vocab), "career_nodes")

    @cached_property
    def feature_rows(self) -> DataFrame:
        """Features and label of all players at the training cutoff, written before anything reads them twice."""
        return self.materialize(predict.career_feature_rows(self.base_graph, v=self.vocab, nodes=self.career_nodes), "feature_rows")

    @cached_property
    def cohort(self) -> DataFrame:
        """The labelled cohort with its train/test split, materialized once."""
        table = predict.checked_cohort(self.materialize(predict.labelled_cohort(self.feature_rows), "labelled_cohort"))
        return self.materialize(predict.stratified_split(table), "cohort")

    @cached_property
    def model(self) -> PipelineModel:
        """The trained forest, saved with the run and reopened from there."""
        path = self.attempt_path("model")
        return predict.train_classifier(self.cohort.where(F.col("split") == "train"), path=path)

    def forecasts(self, cutoff: int = predict.FORECAST_CUTOFF) -> DataFrame:
        """Players active in the year before ``cutoff``, scored by a model of the whole labelled cohort."""
        model = predict.train_classifier(self.cohort, path=self.attempt_path("forecast_model"))
        rows = self.materialize(predict.career_feature_rows(self.base_graph, cutoff, v=self.vocab, nodes=self.career_nodes), "forecast_rows")
        active = predict.active_players(rows, predict.nationality_codes(self.feature_rows), cutoff)
        return self.materialize(predict.forecast(model, active).drop("nationalityEnc"), "forecasts")

    @cached_property
    def calibrated(self) -> DataFrame:
        """Held-out and test rows with their probabilities before and after calibration."""
        parts = self.materialize(predict.stratified_split(self.cohort.where("split = 'train'").drop("split")), "calibration_split")
        model = predict.train_classifier(parts.where("split = 'train'"), path=self.attempt_path("calibrated_model"))
        held_out, test = (self.materialize(predict.score_players(model, rows.where("split = 'test'")), name)
                          for rows, name in ((parts, "held_out"), (self.cohort, "test_rows")))
        return self.materialize(predict.calibrated(held_out, test), "calibrated")

    @cached_property
    def scored(self) -> DataFrame:
        """Scored test rows, materialized so every report reads the same predictions."""
        test = self.cohort.where(F.col("split") == "test")
        return self.materialize(predict.score_players(self.model, test), "scored")


class RelinkedWorkspace(Workspace):
    """The inputs of an earlier workspace linked against another entity cache.

    Stages that don't depend on entities are those of the earlier workspace,
    and are built only once something asks for them.
    """

    def __init__(self, earlier: Workspace, cache_dir: str):
        super().__init__(earlier.spark, earlier.tables_dir, inputs=earlier.inputs, vocab=earlier.vocab, kb=earlier.kb,
                         fuzzy=earlier.fuzzy, cache_dir=cache_dir)
        self.earlier = earlier

    players = property(lambda self: self.earlier.players)
    seasons = property(lambda self: self.earlier.seasons)
    graph_path = property(lambda self: self.earlier.graph_path)
    entities_from_pages = property(lambda self: self.earlier.entities_from_pages)


_REGISTRY: dict[tuple[str, str, bool], tuple[list[tuple], Workspace]] = {}


def table_files(spark: SparkSession, tables_dir: str) -> list[tuple]:
    """Path, length and time of every file of the input tables, as their file system lists them."""
    sc = spark.sparkContext
    found = []
    for name in TABLES:
        path = sc._jvm.org.apache.hadoop.fs.Path(f"{tables_dir.rstrip('/')}/{name}.parquet")
        fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
        if fs.exists(path):
            found += [(f.getPath().toString(), f.getLen(), f.getModificationTime()) for f in fs.listStatus(path)]
    return sorted(found)


def workspace_for(spark: SparkSession, tables_dir: str, fuzzy: bool = False) -> Workspace:
    """The session's shared workspace for a folder of tables.

    Built on first use, and anew once a table's files have changed.
    """
    key = (spark.sparkContext.applicationId, tables_dir.rstrip("/"), fuzzy)
    files = table_files(spark, tables_dir)
    if key not in _REGISTRY or _REGISTRY[key][0] != files:
        _REGISTRY[key] = files, Workspace(spark, tables_dir, fuzzy=fuzzy)
    return _REGISTRY[key][1]
