"""Jobs that train text models on complaints, reviews and documents."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_string,
    lit,
    size,
    stack,
    when,
    year,
)

from millwright.columns import desc
from millwright.functions.conditional import present
from millwright.functions.hashing import hash_bucket
from millwright.functions.text import get_stop_words, tokenize
from millwright.ml import topics
from millwright.ml.balancing import balanced_copies
from millwright.ml.estimators import logistic_regression, with_score
from millwright.ml.metrics import classification_report, confusion_matrix
from millwright.ml.splits import random_split, checkpoint_for_training
from millwright.ml.text_models import (
    TermBayes,
    classify_multilabel,
    cluster_texts,
    count_vectorize,
)
from millwright.ml.validation import tune
from millwright.ml.word_questions import most_similar, odd_one_out
from millwright.ml.word_vectors import SkipGram, analogies, word2vec, word_drift
from millwright.operators.sets import union_all
from millwright.operators.similarity.matrices import truncated_svd
from millwright.operators.similarity.neighbors import vector_similarity
from millwright.operators.similarity.texts import similar_texts
from millwright.operators.sorting import top_k_per_group
from millwright.operators.text.counts import word_count
from millwright.operators.text.weights import TfIdf, tfidf
from millwright.plans.inputs import (
    MARKUP_WORDS,
    SAFETY_FLAG,
    load_complaint_terms,
    is_reviewed,
    load_review_words,
)
from millwright.runtime import (
    map_concurrently,
    checkpoint_to_parquet,
    repartition_small_scan,
)
from millwright.sources.stored import JobOutput
from millwright.sources.tables import distinct_claims, read_table
from millwright.sources.vector_files import (
    read_binary_vectors,
    read_text_vectors,
    write_text_vectors,
)

DOCUMENT_LABELS = ["quality", "toxic"]
SENTIMENT_GRID = {"penalty": ["l1", "l2"], "c": [0.5, 1.0, 2.0]}
ANALOGY_QUESTIONS = [
    ("good", "great", "bad"),
    ("love", "hate", "fresh"),
    ("coffee", "tea", "cookies"),
]


def safety_complaint_triage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a safety-concern classifier on each claim's component and complaint text, and score all claims.

    Half the reviewed claims are used for training, with the minority class upsampled; the rest are held out. Test
    accuracy and recall are published as ``test_report``, and the most informative features as ``telling_terms``.
    """
    split = random_split("clm_sk", 0.5, labelled=is_reviewed())
    claims = distinct_claims(spark, data_dir, SAFETY_FLAG, "fail_part_no", "contdesc")
    claims = checkpoint_to_parquet(
        claims.withColumns(
            {"split": split, "terms": tokenize("contdesc", "term")}
        ).drop("contdesc")
    )
    train = claims.filter("split = 'train'")
    text_features = (
        TfIdf.fit(train, "terms")
        .transform(claims, "clm_sk", "terms")
        .select("clm_sk", "term", "weight")
    )
    component_features = claims.filter(present("fail_part_no")).select(
        "clm_sk", concat(lit("part "), "fail_part_no"), lit(1.0)
    )
    features = checkpoint_to_parquet(text_features.union(component_features))
    balanced_train = checkpoint_to_parquet(
        balanced_copies(
            train.select("clm_sk", SAFETY_FLAG), "clm_sk", SAFETY_FLAG, seed=1
        )
    )
    model = TermBayes.fit(features, balanced_train, "clm_sk", SAFETY_FLAG)
    scored = model.score(
        claims.select("clm_sk", SAFETY_FLAG, "split"), features, "clm_sk"
    )
    scored = checkpoint_to_parquet(
        scored.withColumn("predicted", (F.col("probability") > 0.5).cast("int"))
    )
    confusion = confusion_matrix(
        scored.filter("split = 'test'"), SAFETY_FLAG, "predicted"
    )
    job_output = JobOutput(spark, output)
    job_output.publish(
        "test_report", classification_report(confusion, SAFETY_FLAG, "predicted")
    )
    job_output.publish("telling_terms", model.telling_terms(25))
    return scored


def review_sentiment_search(
    spark: SparkSession,
    data_dir: str,
    vocabulary: int = 100,
    folds: int = 3,
    output: str | None = None,
) -> DataFrame:
    """Tune a logistic sentiment model on binary word features by cross-validated grid search; score all rated reviews.

    Test reviews are excluded from both vocabulary fitting and tuning. Fold scores for every parameter combination are
    published as ``search_results``, and the best model is saved as ``sentiment_model``.
    """
    reviews = load_review_words(
        spark,
        data_dir,
        "score",
        stop_words=get_stop_words(add=[*MARKUP_WORDS, "amp", "https", "quot"]),
    )
    training_cols = {
        "label": (F.col("score") > 3).cast("int"),
        "split": random_split("review_id", 0.1),
        "fold": hash_bucket(folds, "review_id", seed="tuning"),
    }
    rated_reviews = checkpoint_to_parquet(
        reviews.filter(present("score")).withColumns(training_cols).drop("score")
    )
    train = rated_reviews.filter("split = 'train'")
    train_size = rated_reviews.filter("split = 'train'").count()
    vectorizer = count_vectorize(train, "words", vocabulary, binary=True)
    train_features = checkpoint_for_training(
        vectorizer.transform(train).drop("words", "split"), "review_id", train_size
    )
    search = tune(
        train_features,
        partial(logistic_regression, rows=train_size, maxIter=20, tol=1e-4),
        SENTIMENT_GRID,
        folds,
    )
    model = PipelineModel([vectorizer, search.model])
    job_output = JobOutput(spark, output)
    job_output.publish("search_results", search.results)
    job_output.save_model("sentiment_model", model)
    probability = F.col("result.score")
    return with_score(rated_reviews, model, "result").select(
        "review_id",
        "label",
        "split",
        *[lit(value).alias(name) for name, value in search.best.items()],
        probability.alias("probability"),
        (probability > 0.5).cast("int").alias("predicted"),
    )


def document_multilabel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one linear text classifier per label on the labelled documents, and predict labels for every document."""
    valid_labels = {
        label: when(F.col(label).isin(0, 1), F.col(label)) for label in DOCUMENT_LABELS
    }
    documents = repartition_small_scan(
        read_table(spark, data_dir, "documents", "doc_id", "text")
    )
    labelled = documents.join(
        read_table(spark, data_dir, "labels").withColumns(valid_labels),
        "doc_id",
        "left",
    )
    split = random_split("doc_id", 0.2, labelled=present(*DOCUMENT_LABELS))
    tokenized = checkpoint_to_parquet(
        labelled.withColumns({"split": split, "words": tokenize("text")}).drop("text")
    )
    scored = classify_multilabel(
        tokenized.filter("split = 'train'"),
        tokenized,
        "doc_id",
        "words",
        DOCUMENT_LABELS,
    )
    stack_args = [
        col
        for label in DOCUMENT_LABELS
        for col in (lit(label), F.col(label), F.col(f"{label}_margin"))
    ]
    unpivoted = scored.select(
        "doc_id",
        "split",
        stack(lit(len(DOCUMENT_LABELS)), *stack_args).alias(
            "label_name", "actual", "margin"
        ),
    )
    return unpivoted.select(
        "doc_id",
        "label_name",
        "actual",
        "split",
        "margin",
        (F.col("margin") > 0).cast("int").alias("predicted"),
    )


def complaint_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 3, output: str | None = None
) -> DataFrame:
    """Cluster complaint texts with k-means. ``cluster_terms`` lists each cluster's top ten terms by mean weight."""
    assignments, centroids = cluster_texts(
        load_complaint_terms(spark, data_dir), "clm_sk", "terms", clusters
    )
    JobOutput(spark, output).publish(
        "cluster_terms",
        top_k_per_group(centroids, "cluster", [desc("mean_weight"), "term"], 10),
    )
    return assignments


def review_topics(
    spark: SparkSession, data_dir: str, topic_count: int = 3
) -> DataFrame:
    """Extract review topics with latent Dirichlet allocation (LDA) and non-negative matrix factorization (NMF)."""
    reviews = checkpoint_to_parquet(load_review_words(spark, data_dir)).filter(
        size("words") > 0
    )
    methods = {"lda": topics.topics_lda, "nmf": topics.topics_nmf}
    topic_dfs = map_concurrently(
        spark,
        lambda fit: fit(reviews, "review_id", "words", topic_count),
        methods.values(),
    )
    return union_all(dict(zip(methods, topic_dfs)), "method")


def similar_words(
    spark: SparkSession,
    data_dir: str,
    questions: Sequence[tuple[str, str, str]] = ANALOGY_QUESTIONS,
) -> DataFrame:
    """Train word vectors on the reviews, then find each word's five nearest neighbors and solve analogies.

    ``relation`` is ``similar`` when ``prompt`` is a word, and ``analogy`` when it is an analogy question.
    """
    reviews = checkpoint_to_parquet(
        load_review_words(spark, data_dir, stop_words=MARKUP_WORDS)
    )
    vectors = checkpoint_to_parquet(word2vec(reviews, "words", window=3))
    analogy_prompt = format_string("%s is to %s as %s is to", "a", "b", "c")
    matches = {
        "similar": vector_similarity(vectors, "word", "vector", 5),
        "analogy": analogies(vectors, questions, 5).select(
            analogy_prompt, "position", "word", "similarity"
        ),
    }
    return union_all(
        {
            relation: df.toDF("prompt", "position", "word", "similarity")
            for relation, df in matches.items()
        },
        "relation",
    )


def review_word_hints(
    spark: SparkSession,
    data_dir: str,
    terms: int = 3,
    vectors_path: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Suggest additional search terms for each review, and find the semantic outlier among its words.

    ``hint`` is ``search_term`` for the other words most similar to the summary, and ``odd_word`` for the outlier.
    ``vectors_path`` points to a model in word2vec format, read as binary if it ends in ``.bin``. If omitted, vectors
    are trained on the reviews and published in text format as ``word_vectors``, for later runs and other tools.
    """
    reviews = checkpoint_to_parquet(
        load_review_words(spark, data_dir, "summary", stop_words=MARKUP_WORDS)
    )
    if vectors_path is None:
        vectors_path = JobOutput(spark, output).path("word_vectors")
        write_text_vectors(word2vec(reviews, "words", window=3), vectors_path)
    vectors = (
        read_binary_vectors if vectors_path.endswith(".bin") else read_text_vectors
    )(spark, vectors_path)
    hints = {
        "search_term": most_similar(
            vectors, reviews, "review_id", tokenize("summary"), k=terms
        ),
        "odd_word": odd_one_out(vectors, reviews, "review_id", "words").withColumn(
            "position", lit(1)
        ),
    }
    return union_all(hints, "hint").select(
        "review_id", "hint", "position", "word", "similarity"
    )


def review_word_drift(
    spark: SparkSession,
    data_dir: str,
    since_year: int = 2022,
    output: str | None = None,
) -> DataFrame:
    """Fine-tune word vectors on newer reviews, and report new vocabulary and semantic drift.

    Vectors are trained on the reviews before ``since_year``, including undated ones, and then fine-tuned on only the
    rest. ``drift`` is 0 for words absent from the newer reviews, and null for words that appear only in them. The
    updated model is published as ``word_model``, from which ``SkipGram.fit`` can resume training.
    """
    reviews = checkpoint_to_parquet(
        load_review_words(spark, data_dir, "review_time", stop_words=MARKUP_WORDS)
    )
    is_newer = coalesce(year("review_time") >= since_year, lit(False))
    older_reviews = reviews.filter(~is_newer)
    newer_reviews = reviews.filter(is_newer)
    estimator = SkipGram(window=3)
    base_model = estimator.fit(older_reviews, "words")
    updated_model = JobOutput(spark, output).publish(
        "word_model", estimator.fit(newer_reviews, "words", base_model)
    )
    report = word_drift(base_model, updated_model)
    for count_col, texts in ("uses_before", older_reviews), (
        "uses_since",
        newer_reviews,
    ):
        report = report.join(
            word_count(texts, "words").toDF("word", count_col), "word", "left"
        ).fillna(0, count_col)
    return report.select(
        "word", "uses_before", "uses_since", F.round("drift", 6).alias("drift")
    )


def complaint_latent_terms(
    spark: SparkSession, data_dir: str, components: int = 10
) -> DataFrame:
    """Run latent semantic analysis on complaint TF-IDF weights; return term loadings on the top SVD components."""
    weights = tfidf(load_complaint_terms(spark, data_dir), "clm_sk", "terms")
    return truncated_svd(weights.select("clm_sk", "term", "weight"), components)


def similar_complaints(
    spark: SparkSession, data_dir: str, neighbors: int = 5
) -> DataFrame:
    """Find each claim's approximate nearest neighbors by TF-IDF cosine similarity, without comparing all pairs."""
    matches = similar_texts(
        tfidf(load_complaint_terms(spark, data_dir), "clm_sk", "terms"),
        "clm_sk",
        neighbors,
    )
    return matches.select(
        "clm_sk", "position", F.col("neighbor").alias("other_clm_sk"), "cosine"
    )
