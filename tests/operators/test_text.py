"""Test text, HTML and sequence operators on small worked examples. All test data is synthetic."""

import math

import time
from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import concat, lit

from millwright.functions.text import tokenize
from millwright.operators import sequences
from millwright.operators.text import counts, pages
from millwright.operators.text.normalize import (
    NormalizationSteps,
    normalize_tokens,
    normalize_corpus,
    normalize_terms,
)
from millwright.operators.text.tagging import lexicon_sentiment
from millwright.operators.text.weights import TfIdf
from tests.brute_force import longest_common_subsequence
from tests.support import assert_same_rows


def test_counts(frame):
    texts = frame("t string", [("No no NO\nyes\n",), ("no no",), ("",), (None,)])
    assert_same_rows(counts.corpus_stats(texts, "t"), [(18, 6, 3)])
    assert_same_rows(counts.word_count(texts, tokenize("t"), k=1), [("no", 5, 1)])
    assert_same_rows(
        counts.ngram_count(texts, tokenize("t"), 2), [("no no", 3), ("no yes", 1)]
    )
    assert_same_rows(
        counts.term_offsets(texts, tokenize("t"), ["yes"]).drop("t"), [(3, "yes")]
    )


def test_cooccurrence_when_text_exceeds_tile_size(frame, settings):
    settings({"spark.millwright.pairTileSize": 3})
    terms = "abcdefgh"
    term_counts = np.array(
        [[1, 2, 1, 1, 3, 1, 1, 1], [0, 1, 0, 0, 1, 0, 0, 0], [0, 1, 0, 0, 1, 0, 0, 0]]
    )
    texts = frame(
        "t string",
        [(" ".join(np.repeat(list(terms), row)),) for row in term_counts] + [(None,)],
    )
    gram = term_counts.T @ term_counts
    expected = [
        (terms[i], terms[j], w, w / gram[i, i], w / gram[j, j])
        for (i, j), w in np.ndenumerate(gram)
        if i < j
    ]
    assert_same_rows(counts.cooccurrence(texts, tokenize("t")), expected)


def test_tfidf_uses_only_training_vocabulary(frame):
    model = TfIdf.fit(
        frame("t string", [("all rare",), ("all other",)]), tokenize("t"), max_df=0.9
    )
    result = model.transform(
        frame("id int, t string", [(1, "all new rare rare other")]),
        "id",
        tokenize("t"),
        sublinear=True,
    )
    l2_norm = math.hypot(1 + math.log(2), 1)
    assert_same_rows(
        result.select("term", "weight"),
        [("rare", (1 + math.log(2)) / l2_norm), ("other", 1 / l2_norm)],
    )


def test_normalization_steps_can_be_disabled(frame):
    texts = frame("t string", [("<b>The</b> Café won't sell 2 boxes!",), (None,)])
    lexicons = ({"won't": "will not"}, {"boxes": "box"}, ["the"])
    assert_same_rows(
        normalize_corpus(texts, "t", *lexicons).drop("t"),
        [("cafe will not sell box",), (None,)],
    )
    steps = NormalizationSteps(
        accents=False, lower_case=False, digits=False, word_forms=False
    )
    assert_same_rows(
        normalize_corpus(texts, "t", *lexicons, steps).drop("t"),
        [("The Café will not sell 2 boxes",), (None,)],
    )


def test_lemmatization_with_rules_and_lookup_table(frame):
    texts = frame(
        "id int, words array<string>",
        [(1, ["mice", "ponies", "ties", "is"]), (2, []), (3, None)],
    )
    rule_result = texts.filter("id = 1").select(
        normalize_tokens("words", {"mice": "mouse"}, {"ies": "y", "s": ""})
    )
    assert_same_rows(rule_result, [(["mouse", "pony", "tie", "is"],)])
    lookup_result = normalize_terms(
        texts, "id", "words", frame("word string, lemma string", [("is", "be")])
    )
    assert_same_rows(
        lookup_result, [(1, ["mice", "ponies", "ties", "be"]), (2, []), (3, None)]
    )


def test_lexicon_sentiment_supports_fractional_scores(frame):
    texts = frame("id int, t string", [(1, "Fine, not awful"), (2, None)])
    scored = lexicon_sentiment(texts, "id", tokenize("t"), {"fine": 0.5, "awful": -2})
    assert_same_rows(scored, [(1, -1.5, "negative", [0, 2]), (2, 0.0, "neutral", [])])


def test_extracts_text_and_links_from_malformed_html(frame):
    page = """<TITLE>A&amp;amp;B</TITLE><SCRIPT>x = "<a href='no'>"</SCRIPT><!-- <a href=gone>x</a> -->1 < 2
        <A title="a>b href=decoy" HREF = '/x?a=1&amp;b=2'><b>bold
        link</A><a name=top>anchor</a><a data-href=no href=bare>open<a href="">caf&#233;&nbsp;"""
    result = pages.html_links(frame("p string", [(page,), (None,)]), "p").select(
        pages.html_to_text("p"), "hrefs", "anchors"
    )
    expected = (
        "A&amp;B 1 < 2 bold link anchor open café\xa0",
        ["/x?a=1&b=2", "bare", ""],
        ["bold link", "open", "café\xa0"],
    )
    assert_same_rows(result, [expected, (None, [], [])])


def test_extracts_cells_from_nested_and_unclosed_tables(frame):
    page = "<table><tr><th>A<td>B<tr><td>x <TABLE><TR><TD>in</TD></TR></TABLE></td><td>&nbsp;y\n z<tr><td colspan=2>end"
    expected = [
        (1, 1, 1, "A", "A"),
        (1, 1, 2, None, "B"),
        (1, 2, 1, "A", "x in"),
        (1, 2, 2, None, "y z"),
        (1, 3, 1, "A", "end"),
        (2, 1, 1, None, "in"),
    ]
    assert_same_rows(
        pages.html_tables(frame("p string", [(page,), (None,)]), "p"), expected
    )


def test_html_select_filters_by_class(frame):
    page = '<div class="card big">one <div class=card>t<i>wo</i></div></div>'
    page += '<div class="cards">no</div><div class=card>open<p>'
    assert_same_rows(
        pages.html_select(
            frame("p string", [(page,)]), "p", "div", {"class": "card"}
        ).select("text"),
        [("one two",), ("two",), ("open",)],
    )


def test_sequence_expressions(frame):
    dna = frame("s string", [("ATGANATAAAAC",)])
    result = dna.select(
        sequences.reverse_complement("s"),
        sequences.transcribe("s"),
        sequences.translate(concat("s", lit("GG"))),
    )
    assert_same_rows(result, [("GTTTTATNTCAT", "AUGANAUAAAAC", "MX*N")])
    for overlapping, count in ((True, 3), (False, 2)):
        assert_same_rows(
            sequences.sequence_composition(dna, "s", {"m": "AA"}, overlapping).select(
                "m_qty", "m_first"
            ),
            [(count, 7)],
        )


def test_pair_scores_and_matching_kmers(frame):
    rng = np.random.default_rng(0)
    a, b = ("".join(rng.choice(list("ACGTN"), size)) for size in (211, 150))
    sequences_df = frame(
        "f int, m int, s string", [(1, 1, ""), (1, 2, a), (1, 3, b), (2, 1, a)]
    )
    lcs_length = longest_common_subsequence(a, b)
    hamming = sum(x != y for x, y in zip(a, b))
    expected = [
        (1, 1, 2, 0, 0, None),
        (1, 1, 3, 0, 0, None),
        (1, 2, 3, hamming, lcs_length, 100 * lcs_length / 211),
    ]
    assert_same_rows(
        sequences.sequence_pair_scores(sequences_df, "f", "m", "s"), expected
    )
    match_count = sum(
        a[i : i + 3] == b[j : j + 3] for i in range(209) for j in range(148)
    )
    assert_same_rows(
        sequences.kmer_matches(sequences_df, "f", "m", "s", 3), [(1, 2, 3, match_count)]
    )


def test_html_select_handles_unclosed_elements_line_breaks_and_attributes(frame):
    page = "</h1><H1 ID='a&amp;b' id=later hidden>Big <b>news</b> today<p>Body<h1>Brake<br>recall &lt;b&gt;</h1>"
    expected = [
        (0, "Big news today", {"id": "a&b", "hidden": ""}),
        (1, "Brake recall <b>", {}),
    ]
    assert_same_rows(
        pages.html_select(frame("p string", [(page,), (None,), ("",)]), "p", "h1"),
        expected,
    )


def test_nested_table_rows_preserve_document_order(frame):
    page = "<table><td>a<tr class='x y'><td>é<table><tr><td>c</table><tr></tr><td>d</table><tr><td>outside"
    rows = pages.html_table_rows(frame("p string", [(page,)]), "p").orderBy(
        "row_in_page"
    )
    expected = [
        (1, 1, None, ["a"]),
        (1, 2, "x y", ["éc"]),
        (2, 1, None, ["c"]),
        (1, 3, None, []),
        (1, 4, None, ["d"]),
    ]
    assert_same_rows(
        rows.select("table_no", "row_no", "row_class", "cells.text"),
        expected,
        ordered=True,
    )


@pytest.mark.parametrize(
    "markup, parse, text",
    [
        ("<h1>{}</h1>", partial(pages.html_select, tag="h1"), "text"),
        ("<h1>{}", partial(pages.html_select, tag="h1"), "text"),
        ("<tr><td>{}</td></tr>", pages.html_tables, "cell_text"),
        ("<th>{}", pages.html_tables, "header"),
        ("</table><table><tr><td>{}", pages.html_table_rows, "cells[0].text"),
    ],
)
def test_parses_large_page_within_time_limit(frame, markup, parse, text):
    page_df = frame(
        "p string", [("<table>" + "".join(map(markup.format, range(50_000))),)]
    )
    start = time.perf_counter()
    result = parse(page_df, "p").selectExpr(f"int({text})").toArrow()[0].to_pylist()
    assert result == list(range(50_000)) and time.perf_counter() - start < 20
