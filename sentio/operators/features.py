"""TF-IDF features: term extraction, vocabulary fitting and per-document weights.

Terms are lower-cased tokens of two or more word characters plus the pairs
of consecutive tokens. The fitted vocabulary is the ``max_features`` terms
with the largest total count (ties by term), and
``idf = ln((1 + n) / (1 + df)) + 1``. Weights are ``count * idf``, L2-normalised
per document.

Weights are computed relationally as ``(key, term, weight)`` rows; MLlib
vectors with the very same values are built only for model fitting.
"""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.charclass import W

TOKEN = f"{W}{{2,}}"


def tokens(text: Column | str) -> Column:
    """Runs of two or more word characters of the lower-cased text, in order."""
    t = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.lower(t), F.lit(TOKEN), 0)


def unigrams_and_bigrams(toks: Column) -> Column:
    """The tokens followed by each pair of consecutive tokens joined by one space."""
    rest = F.slice(toks, 2, F.greatest(F.size(toks) - 1, F.lit(0)))
    pairs = F.zip_with(toks, rest, lambda a, b: F.when(b.isNotNull(), F.concat_ws(" ", a, b)))
    return F.concat(toks, F.filter(pairs, lambda p: p.isNotNull()))


def terms(text: Column | str) -> Column:
    """All unigram and bigram terms of a text."""
    return unigrams_and_bigrams(tokens(text))


def term_counts(docs: DataFrame, key: str = "example_id", text_col: str = "text",
                extra: tuple[str, ...] = ()) -> DataFrame:
    """``(key, *extra, term, tf)`` for every term of every document.

    ``docs`` has one row per document, so the terms are counted inside each row and nothing is
    shuffled. ``extra`` columns are per-document attributes carried along.
    """
    # Equal terms stand together once sorted; a count is the distance from one term's start to the next one's.
    found = docs.select(key, *extra, F.sort_array(terms(text_col)).alias("__terms"))
    starts = F.filter(F.transform("__terms", lambda t, i: i),
                      lambda i: ~F.get("__terms", i - 1).eqNullSafe(F.get("__terms", i)))
    found = found.select("*", starts.alias("__starts"))
    runs = F.transform("__starts", lambda i, nth: F.struct(
        F.get("__terms", i).alias("term"),
        (F.coalesce(F.get("__starts", nth + 1), F.size("__terms")) - i).cast("bigint").alias("tf")))
    return found.select(key, *extra, F.inline(runs))


def term_totals(tf: DataFrame, *by: str) -> DataFrame:
    """``(*by, term, total, df)``: how often each term occurs, and in how many documents."""
    return tf.groupBy(*by, "term").agg(F.sum("tf").alias("total"), F.count(F.lit(1)).alias("df"))


def top_terms(totals: DataFrame, n_docs: int, max_features: int = 10_000) -> DataFrame:
    """``(term, total, df, idf)`` of the ``max_features`` terms with the largest total, ties by term."""
    top = totals.orderBy(F.desc("total"), F.asc("term")).limit(max_features)
    return top.withColumn("idf", F.log((F.lit(1.0) + n_docs) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0))


def fit_vocabulary(tf: DataFrame, n_docs: int, max_features: int = 10_000) -> DataFrame:
    """``(term, total, df, idf)`` of the top ``max_features`` terms by total count, ties by term."""
    return top_terms(term_totals(tf), n_docs, max_features)


def tfidf_weights(tf: DataFrame, vocabulary: DataFrame, key: str = "example_id") -> DataFrame:
    """``(key, term, weight)``: count times idf, L2-normalised over the document's vocabulary terms.

    The vocabulary holds at most ``max_features`` rows, so it is broadcast.
    """
    extra = [c for c in tf.columns if c not in (key, "term", "tf")]
    raw = (tf.join(F.broadcast(vocabulary.select("term", "idf")), on="term", how="inner")
           .withColumn("raw", F.col("tf") * F.col("idf")))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy(key)))
    return raw.select(key, *extra, "term", (F.col("raw") / norm).alias("weight"))


def vectorizer(vocabulary: list[tuple[str, float]], terms_col: str = "terms",
               out_col: str = "features") -> list:
    """MLlib stages turning a terms array into the L2-normalised TF-IDF vector.

    ``vocabulary`` is the ordered ``(term, idf)`` list; a term's index in the
    vector is its position in the list.
    """
    words = [t for t, _ in vocabulary]
    idf = Vectors.dense([i for _, i in vocabulary])
    counts = CountVectorizerModel.from_vocabulary(words, inputCol=terms_col, outputCol="__tf")
    scaled = ElementwiseProduct(scalingVec=idf, inputCol="__tf", outputCol="__raw")
    normed = Normalizer(p=2.0, inputCol="__raw", outputCol=out_col)
    return [counts, scaled, normed]


def vectorize(docs: DataFrame, vocabulary: list[tuple[str, float]], text_col: str = "text",
              out_col: str = "features") -> DataFrame:
    """Add the TF-IDF vector column of each document's text."""
    # The tokens are a column of their own, so that the text is split once and not for each use of them.
    df = docs.withColumn("__tokens", tokens(text_col)).withColumn("__terms", unigrams_and_bigrams(F.col("__tokens")))
    for stage in vectorizer(vocabulary, "__terms", out_col):
        df = stage.transform(df)
    return df.drop("__tokens", "__terms", "__tf", "__raw")


def named_weights(vectors: DataFrame, vocabulary: list[tuple[str, float]], columns: tuple[str, ...] = ("example_id",),
                  features: str = "features") -> DataFrame:
    """``(*columns, term, weight)``: one row for every term in the TF-IDF vectors of :func:`vectorize`."""
    names = vectors.sparkSession.createDataFrame([(i, t) for i, (t, _) in enumerate(vocabulary)], "place int, term string")
    pairs = (vectors.select(*columns, F.unwrap_udt(features).alias("v"))
             .select(*columns, F.explode(F.arrays_zip("v.indices", "v.values")).alias("pair"))
             .select(*columns, F.col("pair.indices").alias("place"), F.col("pair.values").alias("weight")))
    return pairs.join(F.broadcast(names), "place").select(*columns, "term", "weight")


def document_weights(docs: DataFrame, vocabulary: list[tuple[str, float]], key: str = "example_id",
                     extra: tuple[str, ...] = (), text_col: str = "text") -> DataFrame:
    """``(key, *extra, term, weight)``: the weights of :func:`tfidf_weights` for one row per document.

    A document's norm is worked out inside its row, so nothing is shuffled or sorted.
    """
    return named_weights(vectorize(docs, vocabulary, text_col), vocabulary, (key, *extra))


def top_terms_per_class(totals: DataFrame, k: int, label_col: str = "label") -> DataFrame:
    """The ``k`` most frequent terms per class, ties by term, from ``(label, term, total)``.

    ``row_number() <= k`` lets Spark keep a partial top-k per partition before the shuffle by class.
    """
    w = Window.partitionBy(label_col).orderBy(F.desc("total"), F.asc("term"))
    return (totals.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select(label_col, F.col("rank").cast("int").alias("rank"), F.col("term").alias("token"),
                    F.col("total").alias("n_count")))
