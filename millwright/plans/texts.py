"""Text cleaning and word count jobs for documents, complaints, reviews, news and web pages."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    concat,
    count,
    explode,
    lit,
    lower,
    regexp_extract_all,
    struct,
    substring_index,
    transform,
    when,
    zeroifnull,
)

from millwright.columns import desc
from millwright.functions.nested import json_path
from millwright.functions.strings import split_lines
from millwright.functions.text import remove_stopwords, strip_punctuation, tokenize
from millwright.operators.aggregates import group_aggregate, value_counts
from millwright.operators.reshape import regex_extract_all
from millwright.operators.sorting import top_k_per_group
from millwright.operators.text import counts, tagging
from millwright.operators.text.normalize import NormalizationSteps, normalize_corpus
from millwright.operators.text.pages import (
    html_links,
    html_select,
    html_tables,
    html_to_text,
)
from millwright.operators.text.weights import tfidf
from millwright.operators.windows import rank
from millwright.plans.inputs import load_complaint_terms, load_review_words
from millwright.runtime import checkpoint_to_parquet, repartition_small_scan
from millwright.sources.files import read_text
from millwright.sources.sinks import write_csv
from millwright.sources.stored import JobOutput
from millwright.sources.tables import distinct_claims, landed_files, read_table

# Dealer boilerplate and function words. Informative words such as "not", "on" and "off" are deliberately not listed.
COMPLAINT_STOP_WORDS = """
    advise check claim cus customer guest please sentinel states
    and for has in is it of the this to with
""".split()

# Default word lists for normalizing reviews. Contractions are expanded in this order.
CONTRACTIONS = {
    "can't": "cannot",
    "won't": "will not",
    "n't": " not",
    "'m": " am",
    "'re": " are",
    "'ve": " have",
    "'ll": " will",
    "it's": "it is",
}
WORD_FORMS = {
    "boxes": "box",
    "cookies": "cookie",
    "chips": "chip",
    "cats": "cat",
    "tried": "try",
    "ordered": "order",
}
FUNCTION_WORDS = [
    "a",
    "am",
    "and",
    "are",
    "for",
    "i",
    "in",
    "is",
    "it",
    "of",
    "the",
    "this",
    "to",
]

# The default sentiment lexicon.
LEXICON = {
    **dict.fromkeys(["great", "delicious", "excellent", "perfect", "love"], 3),
    **dict.fromkeys(["good", "recommend"], 2),
    "fresh": 1,
    **dict.fromkeys(["bland", "waste"], -1),
    **dict.fromkeys(["stale", "disappointing"], -2),
    **dict.fromkeys(["awful", "bad", "terrible", "hate"], -3),
}

# Matches an @mention or #hashtag, unless the symbol is part of a word, email address or HTML character reference.
MENTION = r"(?<![\p{L}\p{N}_&])[@#][\p{L}\p{N}_]+"


def word_count(
    spark: SparkSession,
    data_dir: str,
    text_folder: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Count the words in the documents table, or in the plain text files in ``text_folder``.

    A word is the leading run of letters a-z and apostrophes in a space- or newline-delimited token. A single pass
    produces both ``word_counts``, exported as one CSV file, and the corpus statistics, published as ``corpus_size``.
    """
    texts = (
        read_text(spark, text_folder).select(concat("line", lit("\n")))
        if text_folder
        else read_table(spark, data_dir, "documents", "text")
    )
    words = regexp_extract_all(lower("text"), lit(r"(?<![^ \r\n])[a-z']+"), 0)
    word_counts, corpus_stats = counts.word_count_with_stats(
        repartition_small_scan(texts.toDF("text")), "text", words
    )
    word_counts = word_counts.withColumnRenamed("term", "word")
    job_output = JobOutput(spark, output)
    write_csv(word_counts, job_output.path("word_counts"), n_files=1)
    job_output.publish("corpus_size", corpus_stats)
    return word_counts


def complaint_text_clean(
    spark: SparkSession,
    data_dir: str,
    stop_words: Collection[str] = COMPLAINT_STOP_WORDS,
    output: str | None = None,
) -> DataFrame:
    """Strip stop words and punctuation (except "/", as in a/c) from complaints. ``commonest_words`` has the top 20."""
    words = remove_stopwords(
        tokenize(strip_punctuation("contdesc", keep="/", delete="'"), "chunk"),
        stop_words,
    )
    claims = distinct_claims(spark, data_dir, "contdesc")
    cleaned = checkpoint_to_parquet(
        claims.select("clm_sk", when(col("contdesc").isNotNull(), words).alias("words"))
    )
    JobOutput(spark, output).publish(
        "commonest_words", counts.word_count(cleaned, "words", k=20)
    )
    return cleaned.select(
        "clm_sk",
        array_join("words", " ").alias("cleaned"),
        zeroifnull(array_size("words")).alias("word_qty"),
    )


def review_top_bigrams(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return the top bigrams by document frequency, for all reviews and for negative reviews."""
    reviews = load_review_words(spark, data_dir, "score").withColumn(
        "negative", col("score") < 3
    )
    bigram_counts = counts.ngram_count(
        reviews, "words", 2, by="negative", per_document=True
    )
    segments = when(col("negative"), lit(["all", "negative"])).otherwise(lit(["all"]))
    segment_counts = group_aggregate(
        bigram_counts.withColumn("segment", explode(segments)),
        ["segment", "term"],
        review_qty=F.sum("occurrences"),
    )
    top_bigrams = top_k_per_group(
        segment_counts, "segment", [desc("review_qty"), "term"], top
    )
    return top_bigrams.select(
        "segment", "position", col("term").alias("bigram"), "review_qty"
    )


def normalize_reviews(
    spark: SparkSession,
    data_dir: str,
    contraction_list: Mapping[str, str] = CONTRACTIONS,
    word_form_list: Mapping[str, str] = WORD_FORMS,
    stop_list: Collection[str] = FUNCTION_WORDS,
    **steps: bool,
) -> DataFrame:
    """Normalize and lemmatize raw review text. Any step in ``NormalizationSteps`` can be disabled by name."""
    reviews = repartition_small_scan(
        read_table(spark, data_dir, "reviews", "review_id", "text")
    )
    return normalize_corpus(
        reviews,
        "text",
        contraction_list,
        word_form_list,
        stop_list,
        NormalizationSteps(**steps),
    ).drop("text")


def page_text_and_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text, link targets and anchor text from every stored web page."""
    pages = html_links(
        repartition_small_scan(read_table(spark, data_dir, "pages", "page_id", "html")),
        "html",
    )
    return pages.select(
        "page_id", html_to_text("html").alias("page_text"), "hrefs", "anchors"
    )


def html_table_cells(
    spark: SparkSession, data_dir: str, folder: str = "rosters"
) -> DataFrame:
    """Extract every table cell from the downloaded web pages, labelled with its column header."""
    return html_tables(
        landed_files(spark, data_dir, folder).select("file_id", "body"), "body"
    )


def complaint_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute term counts and L2-normalized TF-IDF weights for each complaint."""
    return tfidf(load_complaint_terms(spark, data_dir), "clm_sk", "terms")


def term_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute term co-occurrence weights within complaints, both raw and normalized by each term's own weight."""
    return counts.cooccurrence(
        distinct_claims(spark, data_dir, "contdesc"), tokenize("contdesc", "term")
    )


def anagram_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the distinct words in the documents into sets of anagrams."""
    return counts.anagram_groups(
        repartition_small_scan(read_table(spark, data_dir, "documents", "text")),
        tokenize("text", "letters"),
    )


def lexicon_sentiment(
    spark: SparkSession,
    data_dir: str,
    lexicon: Mapping[str, float] | DataFrame = LEXICON,
) -> DataFrame:
    """Score each review with a sentiment lexicon, and report the token offsets of the matched words."""
    reviews = repartition_small_scan(
        read_table(spark, data_dir, "reviews", "review_id", "text")
    )
    return tagging.lexicon_sentiment(reviews, "review_id", tokenize("text"), lexicon)


def _parse_tagged_token(line: Column) -> Column:
    tag = when(
        line.rlike(r"\A[^\t]+\t(?!O\z)[^\t]+\z"), substring_index(line, "\t", -1)
    )
    return struct(substring_index(line, "\t", 1).alias("token"), tag.alias("tag"))


def entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the tagged tokens in news files into named entities, and rank them by mention count."""
    spans = tagging.entity_spans(
        landed_files(spark, data_dir, "tagged_news"),
        transform(split_lines("body"), _parse_tagged_token),
    )
    mentions = checkpoint_to_parquet(
        group_aggregate(spans, ["entity_name", "entity_type"], mentions=count("*"))
    )
    return rank(
        mentions, "mentions", method="min", descending=True, name="mention_rank"
    )


def page_headlines(
    spark: SparkSession, data_dir: str, tag: str = "h1", **attributes: str
) -> DataFrame:
    """Extract the text of stored page elements matching ``tag`` and ``attributes`` (``h1`` headlines by default)."""
    pages = repartition_small_scan(
        read_table(spark, data_dir, "pages", "page_id", "html")
    )
    return html_select(pages, "html", tag, attributes).drop("attributes")


def review_term_dispersion(
    spark: SparkSession,
    data_dir: str,
    terms: Collection[str] = ("great", "stale", "recommend"),
) -> DataFrame:
    """Return the token offsets of ``terms`` in each review, for a lexical dispersion plot."""
    reviews = repartition_small_scan(
        read_table(spark, data_dir, "reviews", "review_id", "text")
    )
    return counts.term_offsets(reviews, tokenize("text"), terms).drop("text")


def feed_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and relative frequency of each @mention and hashtag in the captured feed."""
    messages = repartition_small_scan(read_table(spark, data_dir, "feed_lines")).select(
        lower(json_path("line", "$.text")).alias("text")
    )
    mentions = regex_extract_all(messages, "text", MENTION).withColumnRenamed(
        "match", "mention"
    )
    return value_counts(mentions, "mention")
