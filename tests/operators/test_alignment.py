"""Tests for sequence alignment and its UDTF, against a full dynamic programming table and exhaustive search."""

import random
from itertools import combinations, groupby

from hypothesis import given, settings
from hypothesis import strategies as st

from millwright.operators.alignment import alignment_steps, edit_runs
from millwright.operators.custom import flat_map
from tests.brute_force import alignment_runs
from tests.support import assert_same_rows

EDIT_OPERATIONS = ["match", "delete", "insert"]


def enumerate_alignments(a: str, b: str) -> list[tuple[int, ...]]:
    options = [(a and a[:1] == b[:1], a[1:], b[1:]), (a, a[1:], b), (b, a, b[1:])]
    alignments = [
        (op, *rest)
        for op, (valid, *suffixes) in enumerate(options)
        if valid
        for rest in enumerate_alignments(*suffixes)
    ]
    return alignments or [()]


@settings(deadline=None)
@given(st.text("ACN", max_size=6), st.text("ACN", max_size=6))
def test_alignment_maximizes_matches_and_breaks_ties_by_operation_order(a, b):
    best = min(enumerate_alignments(a, b), key=lambda ops: (-ops.count(0), ops))
    expected = [(EDIT_OPERATIONS[op], len(list(run))) for op, run in groupby(best)]
    assert [(op, len(symbols)) for _, op, _, _, symbols in edit_runs(a, b)] == expected


def test_edit_runs_match_hand_computed_example():
    expected = [
        (1, "match", 0, 0, "GA"),
        (2, "delete", 2, 2, "TT"),
        (3, "insert", 4, 2, "G"),
        (4, "match", 4, 3, "CA"),
    ]
    assert list(edit_runs("GATTCA", "GAGCA")) == expected


def test_aligns_genome_length_sequences_without_truncation():
    a = "".join(random.Random(0).choices("ACGT", k=30_000))
    runs = list(edit_runs(a, b := a[:20_000] + "NN" + a[20_005:]))
    assert [
        "".join(run[4] for run in runs if run[1] != excluded_op)
        for excluded_op in ("insert", "delete")
    ] == [a, b]
    assert sum(len(run[4]) for run in runs if run[1] == "match") == 29_995


def test_pairwise_alignments_of_large_family_match_brute_force(frame):
    rng = random.Random(1)
    sequences = [
        None,
        "",
        "é",
        *["".join(rng.choices("ACGT", k=rng.randrange(70))) for _ in range(40)],
    ]
    rows = [
        (1, member_id, sequence) for member_id, sequence in enumerate(sequences)
    ] + [(2, 0, "ALONE")]
    pairs = combinations(enumerate(sequences), 2)
    expected = [
        (1, i, j, *run)
        for (i, a), (j, b) in pairs
        for run in alignment_runs(a or "", b or "")
    ]
    assert_same_rows(
        alignment_steps(frame("f int, m int, s string", rows), "f", "m", "s"), expected
    )


def test_flat_map_excludes_passthrough_columns_from_udtf_input(frame, capsys):
    input_df = frame("id int, `a.b` int", [(1, 2), (2, 0), (3, None)])
    result_df = flat_map(
        input_df,
        lambda row: [(len(row), i) for i in range(row["a.b"] or 0)],
        "given int, i int",
        "id",
    )
    assert_same_rows(result_df, [(1, 1, 0), (1, 1, 1)])
    result_df.explain()
    assert "EvalPythonUDTF" in capsys.readouterr().out
