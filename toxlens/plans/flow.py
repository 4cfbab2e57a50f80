"""The training flow, stage by stage, with every stage stored before the next.

``CorpusFlow`` runs preprocessing, the vocabulary / IDF / class-weight fit, the
train/test split and both classifiers for one labelled corpus. Stages are kept
as long as the input files are the same, so lineage stays short and later jobs
read what earlier ones stored. Models that score new text are published under
a path of their own: jobs of any later application load the one trained last,
also after the corpus has changed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel, NaiveBayesModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toxlens.functions import text as T
from toxlens.operators import corpus as C
from toxlens.operators import features as FE
from toxlens.operators import models as M
from toxlens.operators import sampling as S
from toxlens.operators.stages import scoring_chain
from toxlens.sources import tables
from toxlens.sources.files import parquet_sink
from toxlens.sources.storage import input_key, input_state, mark_complete, new_version, newest_version, store_path

CorpusReader = Callable[[SparkSession, str], DataFrame]


@dataclass
class FlowParams:
    """Parameters of the training flow (vocabulary, split, models)."""
    fit_on: str = "all"
    vocab_size: int = 20000
    min_df: int = 5
    fraction: float = 0.8
    seed: int = 42
    reg: float = 0.01
    max_iter: int = 100
    tol: float = 1e-6
    smoothing: float = 1.0


SOURCES: dict[str, CorpusReader] = {
    "tweet_corpus": lambda spark, d: tables.read_corpus(spark, d),
    "documents": lambda spark, d: tables.documents_as_corpus(spark, d),
}
SOURCE_TABLES = {"tweet_corpus": ["tweet_corpus"], "documents": ["documents", "labels"]}


@dataclass
class CorpusFlow:
    """The stored stages of training for one corpus and parameter set."""
    spark: SparkSession
    data_dir: str
    source: str = "tweet_corpus"
    params: FlowParams = field(default_factory=FlowParams)

    state: str = ""

    def __post_init__(self) -> None:
        inputs = self.data_dir.rstrip("/"), self.source, self.params
        self.root = store_path(self.spark, "flows", input_key(*inputs, self.state))
        self.models = store_path(self.spark, "models", input_key(*inputs))
        self._memo: dict[str, object] = {}
        self._paths: dict[str, str] = {}
        self._stale: set[str] = set()

    def renew(self, *names: str) -> None:
        """Build these tables or models anew when they are next used."""
        self._stale.update(names)
        for name in (*names, "terms", "label_counts", "weights", "flagged", "logistic_fit"):
            self._memo.pop(name, None)

    def saved_path(self, name: str) -> str:
        """Where the version of a table or model lies that this flow uses."""
        return self._paths[name]

    def _version(self, name: str, save: Callable[[str], None]) -> str:
        """The newest stored version of ``name``; saved first when there is none or it was renewed."""
        path = None if name in self._stale else newest_version(self.spark, f"{self.root}/{name}")
        if path is None:
            path = new_version(f"{self.root}/{name}")
            save(path)
            self._stale.discard(name)
        self._paths[name] = path
        return path

    def _table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        if name not in self._memo:
            path = self._version(name, lambda path: parquet_sink(build(), path))
            self._memo[name] = self.spark.read.parquet(path)
        return self._memo[name]

    def _save(self, model, path: str) -> None:
        model.write().save(f"{path}/model")
        mark_complete(self.spark, path)

    def _model(self, name: str, loader, build: Callable[[], object]):
        """A saved model, used as loaded back from storage; fitted when none is stored for this input."""
        if name not in self._memo:
            path = self._version(name, lambda path: self._save(build(), path))
            self._memo[name] = loader.load(f"{path}/model")
        return self._memo[name]

    # -- stage 1: cleaned corpus -------------------------------------------
    def corpus(self) -> DataFrame:
        """Raw corpus, one row per line number."""
        return SOURCES[self.source](self.spark, self.data_dir)

    def stage(self) -> DataFrame:
        """The cleaned stage table (stored)."""
        return self._table("stage", lambda: C.preprocess_corpus(self.corpus()))

    def documents(self) -> DataFrame:
        """Labelled documents of the stage table."""
        return self.stage().where(F.col("label").isNotNull()).select("row_no", "clean_text", "filtered_tokens", "label")

    # -- stage 2: split -----------------------------------------------------
    def flagged(self) -> DataFrame:
        """Labelled documents with ``is_train`` from the exact stratified sample: one comparison per row."""
        if "flagged" not in self._memo:
            self._memo["flagged"] = S.with_training_flag(self.documents(), fraction=self.params.fraction, seed=self.params.seed)
        return self._memo["flagged"]

    def train_documents(self) -> DataFrame:
        return self.flagged().where("is_train").drop("is_train")

    def test_documents(self) -> DataFrame:
        """Documents absent from training by (clean_text, label). Their tokens follow from the cleaned text."""
        tokens = T.remove_stop_words(T.tokenize("clean_text")).alias("filtered_tokens")
        return S.holdout_except(self.flagged()).select("row_no", "clean_text", tokens, "label")

    def fit_documents(self) -> DataFrame:
        return self.documents() if self.params.fit_on == "all" else self.train_documents()

    # -- stage 3: features --------------------------------------------------
    def vocabulary(self) -> DataFrame:
        p = self.params
        return self._table(
            "vocabulary", lambda: FE.fit_vocabulary(self.fit_documents(), size=p.vocab_size, min_df=p.min_df).coalesce(1)
        )

    def terms(self) -> list[str]:
        if "terms" not in self._memo:
            self._memo["terms"] = FE.vocabulary_terms(self.vocabulary())
        return self._memo["terms"]

    def label_counts(self) -> dict:
        """Fitted documents per label (one small aggregation, a few numbers)."""
        if "label_counts" not in self._memo:
            rows = self.fit_documents().groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()
            self._memo["label_counts"] = {r["label"]: r["n"] for r in rows}
        return self._memo["label_counts"]

    def idf(self) -> DataFrame:
        """``idx, term, df, idf`` from the vocabulary's document frequencies (stored)."""
        n_docs = sum(self.label_counts().values())
        return self._table("idf", lambda: FE.idf_from_counts(self.vocabulary(), n_docs).coalesce(1))

    def feature_model(self) -> PipelineModel:
        """Term counts and IDF weighting as one saved model over ``filtered_tokens``.

        The IDF weights come from the document frequencies of the vocabulary
        fit, so no extra pass over the documents is needed."""
        def build() -> PipelineModel:
            return PipelineModel(stages=[FE.count_vectorizer(self.terms()), FE.idf_scaler(self.idf())])

        return self._model("feature_model", PipelineModel, build)

    def weights(self) -> DataFrame:
        """One row per label; kept in memory, not stored."""
        if "weights" not in self._memo:
            self._memo["weights"] = S.weights_from_counts(self.spark, self.label_counts())
        return self._memo["weights"]

    def _featurize(self, docs: DataFrame) -> DataFrame:
        with_w = S.with_class_weights(docs, self.weights())
        out = self.feature_model().transform(with_w)
        return out.select("row_no", "label", "class_weight", "raw_features", "features")

    def train(self) -> DataFrame:
        """Training set (stored): row_no, label, class_weight, word counts as raw_features, TF-IDF as features."""
        return self._table("train", lambda: self._featurize(self.train_documents()))

    def test(self) -> DataFrame:
        return self._table("test", lambda: self._featurize(self.test_documents()))

    # -- stage 4: classifiers -----------------------------------------------
    def fresh_naive_bayes(self) -> NaiveBayesModel:
        """A new fit on the training set."""
        idf = self.feature_model().stages[-1].getScalingVec().toArray()
        return M.fit_naive_bayes(M.label_totals(self.train(), idf), smoothing=self.params.smoothing)

    def naive_bayes(self, fitted: NaiveBayesModel | None = None) -> NaiveBayesModel:
        """The saved naive Bayes model; ``fitted``, or a new fit, is saved when there is none."""
        return self._model("naive_bayes", NaiveBayesModel, lambda: fitted or self.fresh_naive_bayes())

    def fresh_logistic(self) -> LogisticRegressionModel:
        """This process's own fit, with its training summary; it is saved for later jobs."""
        if "logistic_fit" not in self._memo:
            p = self.params
            model = M.fit_logistic(self.train(), reg=p.reg, max_iter=p.max_iter, tol=p.tol)
            self.renew("logistic")
            self._memo["logistic_fit"] = model
            self._model("logistic", LogisticRegressionModel, lambda: model)
        return self._memo["logistic_fit"]

    def logistic(self) -> LogisticRegressionModel:
        return self._model("logistic", LogisticRegressionModel, self.fresh_logistic)

    # -- scoring new text -----------------------------------------------------
    def fitted_chain(self, classifier: str, text: str = "text") -> PipelineModel:
        """Model from raw ``text`` to prediction, from this flow's features and classifier."""
        return scoring_chain(text, self.feature_model(), self.naive_bayes() if classifier == "naive_bayes" else self.logistic())

    def publish(self, classifier: str) -> str:
        """Save the chain of ``classifier`` as the one that scores new text from now on."""
        path = new_version(f"{self.models}/{classifier}")
        self._save(self.fitted_chain(classifier), path)
        return path

    def published(self, classifier: str) -> str:
        """Where the chain trained last is stored; trained now only when there is none."""
        return newest_version(self.spark, f"{self.models}/{classifier}") or self.publish(classifier)

    def chain(self, classifier: str) -> PipelineModel:
        """The published model from raw ``text`` to prediction; each version is loaded once."""
        path = self.published(classifier)
        if path not in self._memo:
            self._memo[path] = PipelineModel.load(f"{path}/model")
        return self._memo[path]


_FLOWS: dict[tuple, CorpusFlow] = {}


def get_flow(spark: SparkSession, data_dir: str, source: str = "tweet_corpus", params: FlowParams | None = None) -> CorpusFlow:
    """The flow for one input folder, as its files are now, and one parameter set; shared within a process."""
    params = params or FlowParams()
    state = input_state(spark, *(tables.table_path(data_dir, t) for t in SOURCE_TABLES[source]))
    key = (id(spark), data_dir.rstrip("/"), source, repr(params), spark.sparkContext.getCheckpointDir(), state)
    if key not in _FLOWS:
        _FLOWS[key] = CorpusFlow(spark, data_dir, source, params, state)
    return _FLOWS[key]
