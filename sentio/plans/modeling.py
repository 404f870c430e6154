"""TF-IDF features and shallow classifiers trained on the cleaned train split.

Each job writes its cleaned documents to its own folder under the shared
root first. Model fitting iterates over the training data many times, so
the expensive cleaning is then never recomputed, even when an executor is
lost. Vocabulary, idf, models and predictions are persisted beside them.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from time import perf_counter, time_ns

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import features as FT
from ..operators import metrics as M
from ..operators import models as MD
from ..operators import svm as SV
from ..operators.counting import frequent_terms
from ..operators.sampling import class_sizes, class_weights, mark_first, rank_within, seeded_hash
from ..operators.synthesis import splice_minority
from ..session import bounded_rows, job_dir, spread
from ..sources.store import read_current, snapshots, stored_bytes, write_parquet
from .common import documents, valid_labels

MAX_FEATURES = 10_000
SEED = 42


@dataclass
class Corpus:
    """Cleaned documents of one job run, their label vocabulary and the run's folder."""

    spark: SparkSession
    docs: DataFrame
    labels: list[int]
    out: str

    def split(self, name: str) -> DataFrame:
        """Documents of one split whose label is in the vocabulary."""
        return self.docs.filter((F.col("split") == name) & F.col("label").isin(self.labels))

    def term_counts(self, docs: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
        """Term counts per document; the documents have one row per example_id."""
        return FT.term_counts(spread(docs), extra=extra)

    def train_terms(self) -> DataFrame:
        """Term counts of the training documents, with their labels.

        They take many times the room of the texts, so they are counted anew by each reader and never stored.
        """
        return self.term_counts(self.split("train"), extra=("label",))


def corpus(spark: SparkSession, folder: str, job: str) -> Corpus:
    """Clean the examples (one document per example_id) and write them for this run."""
    out = job_dir(spark, job)
    docs = documents(spark, folder, ["example_id", "split", "label", "text"])
    path = write_parquet(docs, f"{out}/documents", partition_by=["split"])
    return Corpus(spark, spark.read.parquet(path).select("example_id", "split", "label", "text"),
                  valid_labels(spark, folder), out)


def fit_vocabulary(c: Corpus, max_features: int = MAX_FEATURES) -> DataFrame:
    """Fit vocabulary and idf on the training documents and persist them."""
    train = c.split("train")
    vocab = FT.top_terms(frequent_terms(spread(train), max_features).drop("group"), train.count(), max_features)
    path = write_parquet(vocab, f"{c.out}/vocabulary")
    return c.spark.read.parquet(path)


def vocabulary_list(vocab: DataFrame) -> list[tuple[str, float]]:
    """The vocabulary on the driver, in index order (bounded by ``MAX_FEATURES``)."""
    rows = bounded_rows(vocab.select("term", "idf", "total"), limit=MAX_FEATURES, what="vocabulary")
    rows = sorted(rows, key=lambda r: (-r["total"], r["term"]))
    return [(r["term"], float(r["idf"])) for r in rows]


def _features(c: Corpus, docs: DataFrame, vocab: list[tuple[str, float]]) -> DataFrame:
    # Use every core even when the input is a few files.
    return FT.vectorize(spread(docs), vocab).withColumn("label_d", F.col("label").cast("double"))


def _stored_features(c: Corpus, docs: DataFrame, vocab: list[tuple[str, float]], name: str = "features") -> DataFrame:
    """The documents' features without their texts, written once.

    MLlib reads its training rows twice and keeps them in blocks of its own. From stored features
    it takes partitions of bounded size, and no second copy of the rows fills the executors' memory.
    """
    return c.spark.read.parquet(write_parquet(_features(c, docs, vocab).drop("text"), f"{c.out}/{name}"))


# Up to this many training rows, fits that don't depend on each other share the cluster.
ROWS_AT_ONCE = 1_000_000


def _fit_all(fit, settings, n_rows: int) -> list:
    """``fit`` of every setting. Small fits run together; large ones take turns, as each keeps its rows in memory."""
    with ThreadPoolExecutor(max_workers=max(1, min(len(settings), ROWS_AT_ONCE // max(n_rows, 1)))) as pool:
        return list(pool.map(fit, settings))


def _save_predictions(c: Corpus, preds: DataFrame, name: str = "predictions") -> DataFrame:
    path = write_parquet(preds, f"{c.out}/{name}")
    return c.spark.read.parquet(path)


def _logistic(c: Corpus, train: DataFrame, cost: float, weight_col: str | None = None, name: str = "model"):
    total = train.agg(F.sum(F.col(weight_col)) if weight_col else F.count(F.lit(1))).first()[0]
    model = MD.fit_logistic_regression(train, cost, float(total), weight_col, label="label_d")
    model.write().overwrite().save(f"{c.out}/{name}")
    return model


def tfidf_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Unigram-and-bigram vocabulary (top 10,000 terms) and idf fitted on train."""
    return fit_vocabulary(corpus(spark, folder, "tfidf_fit"))


def tfidf_transform(spark: SparkSession, folder: str) -> DataFrame:
    """TF-IDF weights of every cleaned document under the train vocabulary."""
    c = corpus(spark, folder, "tfidf_transform")
    return FT.document_weights(spread(c.docs), vocabulary_list(fit_vocabulary(c)), extra=("split",))


def top_terms_per_class(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The most frequent words of each class in the cleaned training text."""
    train = corpus(spark, folder, "top_terms_per_class").split("train")
    totals = frequent_terms(spread(train), k, by="label", pairs=False).withColumnRenamed("group", "label")
    return FT.top_terms_per_class(totals, k)


def _pairs(docs: DataFrame, preds: DataFrame) -> DataFrame:
    return (docs.select("example_id", F.col("label").alias("truth"))
            .join(preds.select("example_id", "predicted"), on="example_id")
            .withColumn("scope", F.lit(1)))


def majority_label(train: DataFrame) -> int:
    """The most frequent training label, ties to the smaller id."""
    row = (train.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.desc("n"), F.asc("label")).first())
    return int(row["label"])


def _majority_scores(train: DataFrame, evaluated: DataFrame) -> DataFrame:
    top = majority_label(train)
    pairs = (evaluated.select("example_id", F.col("label").alias("truth"))
             .withColumn("predicted", F.lit(top).cast("bigint")).withColumn("scope", F.lit(1)))
    scores = M.overall_scores(M.classification_report(pairs, ["scope"]), ["scope"])
    return scores.select(F.lit(top).cast("bigint").alias("majority_label"), "accuracy", "macro_f1")


def majority_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Always predicting the most frequent training class, scored on test."""
    c = corpus(spark, folder, "majority_baseline")
    return _majority_scores(c.split("train"), c.split("test"))


STRATEGIES = ("none", "class_weights", "oversample", "undersample", "synthesize")


def training_rows(c: Corpus, strategy: str = "none") -> DataFrame:
    """``(label, text, weight, copies)`` to train on, with the classes balanced by one of STRATEGIES.

    ``class_weights`` weighs each class by its inverse frequency; ``oversample`` repeats posts of small
    classes, ``undersample`` drops posts of large ones, ``synthesize`` adds spliced posts to small ones.
    A post that is repeated is one row with as much weight as it has copies, which gives the same model.
    """
    train = c.split("train").select("example_id", "label", "text")
    one = F.lit(1).alias("copies")
    if strategy == "class_weights":
        return train.join(F.broadcast(class_weights(train).select("label", "weight")), "label").select("label", "text", "weight", one)
    if strategy == "none":
        return train.select("label", "text", F.lit(1.0).alias("weight"), one)
    if strategy == "oversample":
        sizes = class_sizes(train).select("label", F.expr("largest % n_rows").alias("n_first"), F.expr("largest div n_rows").alias("each"))
        copies = (F.col("each") + F.col("among_first").cast("int")).cast("int")
        return mark_first(train, sizes, SEED).select("label", "text", copies.cast("double").alias("weight"), copies.alias("copies"))
    if strategy == "undersample":
        sizes = class_sizes(train).select("label", F.col("smallest").alias("n_first"))
        return mark_first(train, sizes, SEED).filter("among_first").select("label", "text", F.lit(1.0).alias("weight"), one)
    rows = train.drop("example_id").unionByName(splice_minority(train, SEED).select("label", "text")).select(
        "label", "text", F.lit(1.0).alias("weight"), one)
    # Fitting reads the rows several times: their joins run once.
    return c.spark.read.parquet(write_parquet(rows, f"{c.out}/training/{strategy}"))


def _fit_and_predict(c: Corpus, cost: float = 1.0, strategy: str = "none"):
    vocab = vocabulary_list(fit_vocabulary(c))
    model = _logistic(c, _stored_features(c, training_rows(c, strategy), vocab), cost, "weight")
    preds = MD.predict_most_probable(model, _features(c, c.split("test"), vocab))
    return model, vocab, _save_predictions(c, preds)


def logistic_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Multinomial logistic regression (C = 1) on TF-IDF; predictions for test."""
    _, _, preds = _fit_and_predict(corpus(spark, folder, "logistic_regression"))
    return preds


def weighted_logreg(spark: SparkSession, folder: str) -> DataFrame:
    """Logistic regression with balanced class weights."""
    _, _, preds = _fit_and_predict(corpus(spark, folder, "weighted_logreg"), strategy="class_weights")
    return preds


def oversampled_logreg(spark: SparkSession, folder: str) -> DataFrame:
    """Logistic regression on the oversampled training documents."""
    _, _, preds = _fit_and_predict(corpus(spark, folder, "oversampled_logreg"), strategy="oversample")
    return preds


def stored_classifier(spark: SparkSession, folder: str, out: str) -> PipelineModel:
    """The logistic model with its feature steps as stored under ``out``; it is fitted first if there is none.

    ``out`` names the finished model in a small table of its own, so a run that stops while fitting
    leaves nothing to be mistaken for one, and every later run loads the same model.
    """
    if not snapshots(spark, out):
        c = corpus(spark, folder, "text_classifier")
        vocab = vocabulary_list(fit_vocabulary(c))
        model = _logistic(c, _stored_features(c, c.split("train"), vocab), 1.0)
        MD.text_classifier(vocab, model).write().save(f"{c.out}/classifier")
        write_parquet(spark.createDataFrame([(f"{c.out}/classifier",)], "path string"), f"{out}/v{time_ns()}")
    return PipelineModel.load(read_current(spark, out).first()["path"])


FOLDS = 5


def text_folds(docs: DataFrame, folds: int, seed: int = SEED) -> DataFrame:
    """Add ``fold`` from 1: the different texts are dealt in turn in hashed order, and equal texts share a fold.

    So every fold has a text if there are as many texts as folds.
    """
    texts = docs.select("text").distinct().select("text", F.lit(0).alias("__all"), seeded_hash(seed, "text").alias("__h"))
    ranked = rank_within(texts, ["__all"], "__h", "text")
    return docs.join(ranked.select("text", (F.col("rank") % folds + 1).cast("int").alias("fold")), "text")


def judge_labels(model, df: DataFrame, known: list[int]) -> DataFrame:
    """How probable a model finds each row's label, and the label that it finds most probable (ties to the smaller id).

    ``known`` are the labels that the model was fitted on; any other has probability 0.
    """
    p = vector_to_array("probability")
    ranked = F.array_max(F.array(*(F.struct(p[i].alias("p"), F.lit(-i).cast("bigint").alias("minus")) for i in known)))
    own = F.when(F.col("label").isin(known), p[F.col("label").cast("int")]).otherwise(0.0)
    return (model.transform(df).withColumn("best", ranked).withColumn("label_probability", own)
            .select("example_id", "fold", "label", "label_probability", (-F.col("best.minus")).alias("suggested"),
                    F.col("best.p").alias("suggested_probability"))
            .withColumn("suspect", F.col("suggested") != F.col("label")))


def audit_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Every training post with the label that a model suggests which never saw its text; ``suspect`` where they differ.

    The posts are dealt into five folds by text. Each fold is judged by a logistic model whose vocabulary,
    idf and weights come from the other four. If there are none (all posts have one text), the post's own
    label can't be judged: ``suggested`` and its probability are null and ``suspect`` is false.
    """
    c = corpus(spark, folder, "audit_training_labels")
    docs = text_folds(c.split("train").drop("split"), FOLDS)
    docs = spark.read.parquet(write_parquet(docs, f"{c.out}/folds", partition_by=["fold"])).select(
        "example_id", "label", "text", "fold")
    sizes = docs.groupBy("fold", "label").count().collect()  # at most one row per fold and label

    def judged(fold: int) -> None:
        others = F.col("fold") != fold
        known = sorted({r["label"] for r in sizes if r["fold"] != fold})
        n = sum(r["count"] for r in sizes if r["fold"] != fold)
        own, path = docs.filter(F.col("fold") == fold), f"{c.out}/judged/part={fold}"
        if not known:
            write_parquet(own.select("example_id", "fold", "label", F.lit(0.0).alias("label_probability"),
                                     F.lit(None).cast("bigint").alias("suggested"),
                                     F.lit(None).cast("double").alias("suggested_probability"), F.lit(False).alias("suspect")), path)
            return
        totals = frequent_terms(spread(docs.filter(others)), MAX_FEATURES).drop("group")
        vocab = FT.top_terms(totals, n, MAX_FEATURES)
        vocab = vocabulary_list(spark.read.parquet(write_parquet(vocab, f"{c.out}/vocabulary/part={fold}")))
        model = _logistic(c, _features(c, docs.filter(others), vocab), 1.0, name=f"models/{fold}")
        write_parquet(judge_labels(model, _features(c, own, vocab), known), path)

    folds = sorted({r["fold"] for r in sizes})
    if not folds:
        return spark.createDataFrame([], "example_id bigint, fold int, label bigint, label_probability double, "
                                         "suggested bigint, suggested_probability double, suspect boolean")
    _fit_all(judged, folds, sum(r["count"] for r in sizes))
    return spark.read.parquet(f"{c.out}/judged").drop("part")


def linear_svm(spark: SparkSession, folder: str, cost: float = 1.0) -> DataFrame:
    """One-vs-rest linear SVM (C = 1) on TF-IDF; predictions for test."""
    c = corpus(spark, folder, "linear_svm")
    vocab = vocabulary_list(fit_vocabulary(c))
    model = SV.fit_linear_svm(_features(c, c.split("train"), vocab), cost)
    write_parquet(model.table(spark), f"{c.out}/model")
    preds = SV.predict_largest_margin(model, _features(c, c.split("test"), vocab))
    return _save_predictions(c, preds)


def _naive_bayes(c: Corpus, vocab_size: int, weights: DataFrame, alpha: float, path: str) -> tuple[DataFrame, DataFrame]:
    """Fit naive Bayes on the training documents' term weights; its two tables are written under ``path``."""
    tables = MD.fit_naive_bayes(weights, c.split("train"), vocab_size=vocab_size, alpha=alpha)
    return tuple(c.spark.read.parquet(write_parquet(t, f"{path}/{name}")) for t, name in zip(tables, ("classes", "terms")))


def naive_bayes(spark: SparkSession, folder: str, alpha: float = 1.0) -> DataFrame:
    """Multinomial naive Bayes (add-one smoothing) on TF-IDF; predictions for test."""
    c = corpus(spark, folder, "naive_bayes")
    vocab, test = vocabulary_list(fit_vocabulary(c)), c.split("test")
    weights = FT.document_weights(c.split("train"), vocab, extra=("label",))
    model = _naive_bayes(c, len(vocab), weights, alpha, f"{c.out}/model")
    preds = MD.predict_naive_bayes(FT.document_weights(test, vocab), test, *model, alpha)
    return _save_predictions(c, preds)


def _scores(truth: DataFrame, predictions: DataFrame, by: str) -> DataFrame:
    """The classification report of predictions ``(by, example_id, predicted)``."""
    truth = truth.select("example_id", F.col("label").alias("truth"))
    return M.classification_report(truth.join(predictions, "example_id"), [by])


def compare_shallow_models(spark: SparkSession, folder: str) -> DataFrame:
    """Logistic regression, linear SVM and naive Bayes side by side: test scores per class, fitting time and size.

    All three are fitted on the same features, which are computed before the clock starts. Models,
    predictions and the comparison are written under the run's folder.
    """
    c = corpus(spark, folder, "compare_shallow_models")
    vocab, test = vocabulary_list(fit_vocabulary(c)), c.split("test")
    train, tested, rows = _stored_features(c, c.split("train"), vocab), _features(c, test, vocab), []
    n = float(train.count())

    def logistic(path: str):
        model = MD.fit_logistic_regression(train, 1.0, n, label="label_d")
        model.write().save(path)
        return lambda: MD.predict_most_probable(model, tested)

    def svm(path: str):
        model = SV.fit_linear_svm(train, 1.0)
        write_parquet(model.table(spark), path)
        return lambda: SV.predict_largest_margin(model, tested)

    def bayes(path: str):
        model = _naive_bayes(c, len(vocab), FT.named_weights(train, vocab, ("label",)), 1.0, path)
        return lambda: MD.predict_naive_bayes(FT.named_weights(tested, vocab), test, *model)

    for name, fit in (("logistic_regression", logistic), ("linear_svm", svm), ("naive_bayes", bayes)):
        start = perf_counter()
        predictions = fit(f"{c.out}/models/{name}")
        rows.append((name, perf_counter() - start, stored_bytes(spark, f"{c.out}/models/{name}")))
        write_parquet(predictions().select("example_id", "predicted"), f"{c.out}/predictions/model={name}")
    report = _scores(test, spark.read.parquet(f"{c.out}/predictions"), "model")
    overall = M.overall_scores(report, ["model"]).select("model", "accuracy", "macro_f1")
    labels = F.explode(F.array(*(F.lit(i).cast("bigint") for i in c.labels))).alias("label")
    table = (spark.createDataFrame(rows, "model string, train_seconds double, model_bytes bigint").select("*", labels)
             .join(report.drop("accuracy", "macro_f1"), ["model", "label"], "left").join(overall, "model", "left").fillna(0))
    return spark.read.parquet(write_parquet(table.select(
        "model", "label", "support", "precision", "recall", "f1", "accuracy", "macro_f1", "train_seconds", "model_bytes"),
        f"{c.out}/comparison"))


def compare_imbalance_strategies(spark: SparkSession, folder: str) -> DataFrame:
    """Validation scores of the logistic model under each way to balance the classes; the best one is chosen.

    Vocabulary and idf always come from the unchanged training posts. The predictions and per-class
    scores of every strategy and the chosen model are written under the run's folder.
    """
    c = corpus(spark, folder, "compare_imbalance_strategies")
    vocab, valid = vocabulary_list(fit_vocabulary(c)), c.split("validation")
    tested = _features(c, valid, vocab)

    def fitted(strategy: str):
        train = _features(c, training_rows(c, strategy), vocab)
        n, total = train.agg(F.sum("copies"), F.sum("weight")).first()
        model = MD.fit_logistic_regression(train, 1.0, float(total), "weight", label="label_d")
        write_parquet(MD.predict_most_probable(model, tested), f"{c.out}/predictions/strategy={strategy}")
        return n, model

    found = dict(zip(STRATEGIES, _fit_all(fitted, STRATEGIES, c.split("train").count())))
    report = _scores(valid, spark.read.parquet(f"{c.out}/predictions"), "strategy")
    report = spark.read.parquet(write_parquet(report, f"{c.out}/report"))
    scores = {r["strategy"]: r for r in M.overall_scores(report, ["strategy"]).collect()}
    rows = [(s, found[s][0], scores[s]["accuracy"] if s in scores else 0.0, scores[s]["macro_f1"] if s in scores else 0.0)
            for s in STRATEGIES]
    best = max(rows, key=lambda r: r[3])[0]  # of equal ones the first
    found[best][1].write().save(f"{c.out}/model")
    return spark.createDataFrame([(*r, r[0] == best) for r in rows],
                                 "strategy string, n_train bigint, accuracy double, macro_f1 double, chosen boolean")


def select_regularization(spark: SparkSession, folder: str,
                          grid: tuple[float, ...] = (0.01, 0.1, 1.0, 10.0, 100.0)) -> DataFrame:
    """Choose C by validation macro-F1 over a fixed grid, then persist the chosen model."""
    c = corpus(spark, folder, "select_regularization")
    vocab = vocabulary_list(fit_vocabulary(c))
    train = _stored_features(c, c.split("train"), vocab)
    valid = _stored_features(c, c.split("validation"), vocab, "validation_features")
    n = train.count()

    def fit_and_score(cost: float):
        model = MD.fit_logistic_regression(train, cost, float(n), label="label_d")
        preds = MD.predict_most_probable(model, valid)
        score = M.overall_scores(M.classification_report(_pairs(valid, preds), ["scope"]), ["scope"]).first()
        return float(cost), float(score["macro_f1"] if score else 0.0), model

    fitted = _fit_all(fit_and_score, grid, n)
    results = [(cost, f1) for cost, f1, _ in fitted]
    models = {cost: model for cost, _, model in fitted}
    best = max(results, key=lambda r: (r[1], -r[0]))[0]
    models[best].write().overwrite().save(f"{c.out}/model")
    return spark.createDataFrame([(cost, f1, cost == best) for cost, f1 in results],
                                 "c double, val_macro_f1 double, chosen boolean")


def tfidf_logreg_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """The shallow baseline end to end, ending in a per-class and overall report."""
    c = corpus(spark, folder, "tfidf_logreg_baseline")
    _, _, preds = _fit_and_predict(c)
    report = M.classification_report(_pairs(c.split("test"), preds), ["scope"]).drop("scope")
    return spark.read.parquet(write_parquet(report, f"{c.out}/report"))


def explain_linear(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Top terms pushing each test prediction of the logistic model toward its class."""
    c = corpus(spark, folder, "explain_linear")
    model, vocab, preds = _fit_and_predict(c)
    n_train = c.split("train").count()
    means = (FT.named_weights(spark.read.parquet(f"{c.out}/features"), vocab, ())
             .groupBy("term").agg((F.sum("weight") / F.lit(float(n_train))).alias("mean")))
    coefficients = MD.coefficient_table(spark, model, [t for t, _ in vocab])
    test_weights = FT.document_weights(c.split("test"), vocab)
    return MD.explain_linear(test_weights, preds, coefficients, means, k)
