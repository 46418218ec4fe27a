"""Test the ML jobs' accuracy on held-out data and check their metrics against brute-force implementations."""

from collections import Counter
from itertools import combinations
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from millwright.ml.estimators import score_with_saved_model
from millwright.plans import claim_models, recommendations, text_models, vectors
from millwright.plans.catalog import JOBS
from millwright.plans.inputs import MARKUP_WORDS, REVIEW_STOP_WORDS
from millwright.plans.inputs_sql import CLAIMS, MEASURE_LIST, COMPLETE_CLAIMS
from millwright.plans.recommendations_sql import LATEST_RATINGS
from millwright.runtime import map_concurrently
from tests.brute_force import auc, distances, tfidf_matrix, words
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def complaints(db) -> pd.Series:
    return (
        db.sql("SELECT DISTINCT clm_sk, contdesc FROM claims")
        .df()
        .set_index("clm_sk")
        .contdesc
    )


@pytest.fixture(scope="module")
def weights(complaints) -> pd.DataFrame:
    return tfidf_matrix(complaints)


@pytest.fixture(scope="module")
def embeddings(db) -> pd.DataFrame:
    return db.sql(
        "SELECT vec_id, embedding::DOUBLE[] AS v, label FROM embeddings WHERE len(embedding) = 64 ORDER BY 1"
    ).df()


def _get_test_split(
    result: pd.DataFrame, expected_fraction: float, tolerance: float
) -> pd.DataFrame:
    assert (result.split[result.split != "unlabelled"] == "test").mean() == approx(
        expected_fraction, abs=tolerance
    )
    return result[result.split == "test"]


def test_classifier_comparison(run, db, results):
    result = run(claim_models.classifier_comparison)
    folds = result[["clm_sk", "final_target", "fold"]].drop_duplicates()
    assert_same_rows(
        folds.iloc[:, :2],
        db.sql(
            f"SELECT clm_sk, final_target FROM {COMPLETE_CLAIMS} WHERE final_target IN (0, 1)"
        ),
    )
    assert len(result) == 9 * len(folds) and np.isfinite(result.score).all()
    assert (
        np.ptp(pd.crosstab(folds.final_target, folds.fold).to_numpy(), axis=1).max()
        <= 1
    )
    aucs = pd.Series(
        {
            key: auc(rows.final_target, rows.score)
            for key, rows in result.groupby(["model", "fold"])
        }
    )
    auc_by_model = aucs.groupby(level=0).mean()
    assert auc_by_model.max() >= 0.68 and (auc_by_model >= 0.6).sum() >= 6, auc_by_model
    assert_same_rows(
        results.read("fold_report").select("model", "fold", "auc"), aucs.reset_index()
    )


def test_ensemble_vote_stack(run):
    result = run(claim_models.ensemble_vote_stack)
    probabilities = result[["p_logistic", "p_forest", "p_boosted"]]
    test = _get_test_split(result, 0.2, 0.04)
    assert probabilities.assign(stacked=result.stacked).stack().between(0, 1).all()
    assert (
        result.hard_vote == ((probabilities > 0.5).sum(axis=1) >= 2)
    ).all() and np.allclose(result.soft_vote, probabilities.mean(axis=1))
    assert (
        min(
            auc(test.final_target, test.soft_vote), auc(test.final_target, test.stacked)
        )
        >= 0.62
    )


def test_symptom_class_scoring(run, complaints, results):
    result = run(claim_models.symptom_class_scoring)
    test = _get_test_split(result, 0.2, 0.04)
    assert (
        len(result) == len(complaints)
        and result.predicted.isin(result.symp_class_nm[result.split == "train"]).all()
    )
    assert (test.predicted == test.symp_class_nm).mean() >= 0.55
    assert_same_rows(run(claim_models.score_symptoms, output=results.root), result)


def test_claim_isolation_anomalies(run, db):
    features = (
        db.sql(f"SELECT clm_sk, {MEASURE_LIST} FROM {COMPLETE_CLAIMS}")
        .df()
        .set_index("clm_sk")
    )
    result = run(claim_models.claim_isolation_anomalies).sort_values(
        ["anomaly_score", "clm_sk"], ascending=[False, True]
    )
    assert result.flagged.tolist() == [
        10 * i < len(features) for i in range(len(features))
    ]
    outlier_ids = features.index[
        ((features - features.mean()).abs() > 5 * features.std()).any(axis=1)
    ]
    assert (
        result.anomaly_score.between(0, 1).all()
        and result.flagged[result.clm_sk.isin(outlier_ids)].mean() >= 0.7
    )


def test_claim_density_anomalies(run, db):
    points = (
        db.sql("SELECT DISTINCT clm_sk, days_to_fail, labor_hours FROM claims")
        .df()
        .dropna()
        .set_index("clm_sk")
        .astype(float)
    )
    z_scores = (points - points.mean()) / points.std(ddof=0)
    result = run(claim_models.claim_density_anomalies).sort_values(
        ["density", "clm_sk"]
    )
    assert result.flagged.tolist() == [20 * i < len(points) for i in range(len(points))]
    exact_density = np.exp(
        -(
            distances(z_scores.loc[result.clm_sk[::50]].to_numpy(), z_scores.to_numpy())
            ** 2
        )
        / 2
    ).mean(1) / (2 * np.pi)
    assert result.density[::50].tolist() == approx(exact_density, rel=0.02)


def test_safety_complaint_triage(run, complaints, results):
    result = run(text_models.safety_complaint_triage)
    test = _get_test_split(result, 0.5, 0.05)
    recalls = (test.predicted == test.final_target).groupby(test.final_target).mean()
    assert (
        len(result) == len(complaints)
        and result.probability.between(0, 1).all()
        and recalls.mean() >= 0.65
    )
    assert_same_rows(
        results.read("test_report").select("final_target", "class_recall"),
        recalls.items(),
    )
    assert results.read("telling_terms").count() == 50


def test_review_sentiment_search(run, frame, results):
    result = run(text_models.review_sentiment_search)
    test = _get_test_split(result, 0.1, 0.03)
    cv_results = results.read("search_results").toPandas()
    assert (test.predicted == test.label).mean() >= 0.8
    assert cv_results.fold_scores.map(len).tolist() == [3] * 6
    assert (
        cv_results.merge(result[["penalty", "c"]].drop_duplicates()).mean_score.item()
        == cv_results.mean_score.max()
    )
    new_reviews = frame(
        "words array<string>", [(["great", "delicious"],), (["awful", "stale"],)]
    )
    assert [
        row.prediction
        for row in score_with_saved_model(
            results.model_path("sentiment_model"), new_reviews
        ).collect()
    ] == [1, 0]


def test_document_multilabel(run, db):
    result = run(text_models.document_multilabel)
    assert [(len(result) // 2,)] == db.sql("SELECT count(*) FROM documents").fetchall()
    assert (result.predicted == (result.margin > 0)).all() and (
        result.groupby("doc_id").split.nunique() == 1
    ).all()
    aucs = {
        key: auc(rows.actual, rows.margin)
        for key, rows in result[result.split != "unlabelled"].groupby(
            ["split", "label_name"]
        )
    }
    assert (
        min(aucs["train", label] for label in text_models.DOCUMENT_LABELS) >= 0.8
    ), aucs
    if (result.split != "unlabelled").sum() >= 2 * 3_000:
        assert (
            min(aucs["test", label] for label in text_models.DOCUMENT_LABELS) >= 0.6
        ), aucs


def test_complaint_clusters(run, weights, results):
    result = run(text_models.complaint_clusters, output=results.root).set_index(
        "clm_sk"
    )
    assert sorted(result.index) == sorted(weights.index)
    result = result.loc[weights.index]
    x = weights.to_numpy()
    centroids = np.array([x[result.cluster == cluster].mean(0) for cluster in range(3)])
    centroid_dists = np.sqrt(1 - 2 * x @ centroids.T + np.square(centroids).sum(1))
    assert np.allclose(
        result.distance, centroid_dists[range(len(x)), result.cluster], atol=1e-6
    )
    assert (centroid_dists.argmin(1) == result.cluster).mean() >= 0.98 and results.read(
        "cluster_terms"
    ).count() == 30


def test_complaint_latent_terms(run, weights):
    result = run(text_models.complaint_latent_terms)
    x = weights.to_numpy()
    loadings = (
        result.pivot(index="term", columns="component", values="loading")
        .loc[weights.columns]
        .to_numpy()
    )
    singular_vals = result.groupby("component").singular_value.max().to_numpy()
    assert singular_vals == approx(
        np.sqrt(np.linalg.eigvalsh(x.T @ x)[::-1][:10]), rel=0.01
    )
    assert np.linalg.norm(x @ loadings, axis=0) == approx(
        singular_vals
    ) and np.allclose(loadings.T @ loadings, np.eye(10))


def test_similar_complaints(run, weights):
    result = run(text_models.similar_complaints).sort_values(["clm_sk", "position"])
    assert (result.clm_sk != result.other_clm_sk).all() and not result.duplicated(
        ["clm_sk", "other_clm_sk"]
    ).any()
    assert (
        result.groupby("clm_sk").cumcount() + 1 == result.position
    ).all() and result.position.max() == 5
    assert not (result.groupby("clm_sk").cosine.diff() > 0).any()
    queries = weights.sample(min(len(weights), 2_000), random_state=0)
    cosines = queries.to_numpy() @ weights.to_numpy().T
    pairs = result[result.clm_sk.isin(queries.index)]
    assert np.allclose(
        pairs.cosine,
        cosines[
            queries.index.get_indexer(pairs.clm_sk),
            weights.index.get_indexer(pairs.other_clm_sk),
        ],
    )
    assert pairs.cosine.sum() >= 0.9 * np.sort(cosines)[:, -6:-1].sum()


def test_review_topics(run, db):
    result = run(text_models.review_topics).sort_values("position")
    token_sets = [
        tokens
        for (text,) in db.sql("SELECT text FROM reviews").fetchall()
        if (tokens := set(words(text)) - set(REVIEW_STOP_WORDS))
    ]
    postings = {
        term: {i for i, tokens in enumerate(token_sets) if term in tokens}
        for term in set(result.term)
    }
    assert len(result) == 2 * 3 * 20 and (result.weight > 0).all()
    for method, rows in result.groupby("method"):
        pairs = [
            pair
            for _, terms in rows.groupby("topic").term
            for pair in combinations(map(postings.get, terms), 2)
        ]
        lift = np.mean(
            [len(a & b) * len(token_sets) / (len(a) * len(b)) for a, b in pairs]
        )
        assert lift >= 1.3 and rows.term.nunique() >= 35, (
            method,
            lift,
            rows.term.nunique(),
        )
        assert not (rows.groupby("topic").weight.diff() > 0).any()


def test_similar_words(run, db):
    result = run(text_models.similar_words)
    assert (
        set(result.relation) == {"similar", "analogy"}
        and (result.groupby("prompt").size() == 5).all()
    )
    vocabulary = {
        word
        for (text,) in db.sql("SELECT text FROM reviews").fetchall()
        for word in words(text)
    }
    assert set(result.prompt[result.relation == "similar"]) == vocabulary - set(
        MARKUP_WORDS
    )
    positive_words = {"great", "delicious", "excellent", "perfect", "good", "fresh"}
    assert (
        result[result.prompt.isin(positive_words)].word.isin(positive_words).mean()
        >= 0.5
    )


def test_review_word_hints(run, db, results):
    result = run(text_models.review_word_hints).sort_values("position")
    files = sorted(Path(results.path("word_vectors")).glob("part-*"))
    header, *lines = [
        line.split() for file in files for line in file.read_text().splitlines()
    ]
    unit_vectors = pd.DataFrame(
        {word: np.array(values, float) for word, *values in lines}
    ).T
    assert header == [str(size) for size in unit_vectors.shape]
    actual = result.groupby(["review_id", "hint"]).similarity.agg(list).to_dict()
    reviews = db.sql(
        "SELECT review_id, summary, text FROM reviews QUALIFY count(*) OVER (PARTITION BY review_id) = 1"
    )
    for review_id, summary, text in reviews.fetchall():
        for hint, input_text in ("search_term", summary), ("odd_word", text):
            in_vocab = [
                word for word in words(input_text) if word in unit_vectors.index
            ]
            expected = []
            if in_vocab:
                cosines = (
                    unit_vectors
                    @ (query := unit_vectors.loc[in_vocab].to_numpy().sum(0))
                    / np.linalg.norm(query)
                )
                expected = (
                    [cosines[in_vocab].min()]
                    if hint == "odd_word"
                    else sorted(cosines.drop(in_vocab))[:-4:-1]
                )
            assert actual.get((review_id, hint), []) == approx(expected, abs=1e-5)


def test_review_word_drift(run, db, results):
    result = run(text_models.review_word_drift).set_index("word")
    freqs = {False: Counter(), True: Counter()}
    for is_newer, text in db.sql(
        "SELECT coalesce(year(review_time) >= 2022, false), text FROM reviews"
    ).fetchall():
        freqs[is_newer].update(
            word for word in words(text) if word not in text_models.MARKUP_WORDS
        )
    assert result.index.is_unique and set(result.index) == set(
        freqs[False] + freqs[True]
    )
    assert (
        Counter(result.uses_before.to_dict()) == freqs[False]
        and Counter(result.uses_since.to_dict()) == freqs[True]
    )
    assert (result.drift.isna() == (result.uses_before == 0)).all()
    assert (result.drift[result.uses_since == 0] == 0).all()
    # Word usage is stable across years. Vectors retrained from scratch would be unaligned and drift by about 1.
    assert 0 < result.drift[result.uses_since > 0].median() < 0.1
    assert len(
        db.sql(f"SELECT word FROM '{results.path('word_model')}/*.parquet'").fetchall()
    ) == 2 * len(result)


def test_embedding_pca(run, embeddings):
    x = np.stack(embeddings.v)
    _, singular_vals, components = np.linalg.svd(x - x.mean(0), full_matrices=False)
    variances = singular_vals**2 / (len(x) - 1)
    expected = [
        (
            i + 1,
            dim,
            x[:, dim].mean(),
            loading,
            variances[i],
            variances[i] / variances.sum(),
        )
        for i, component in enumerate(components[:3])
        for dim, loading in enumerate(
            component * np.sign(component[np.abs(component).argmax()])
        )
    ]
    assert_same_rows(run(vectors.embedding_pca), expected)


def test_cluster_count_selection(run, embeddings):
    result = run(vectors.cluster_count_selection).sort_values("vec_id")
    x = np.stack(embeddings.v)
    sq_dists = distances(x, x) ** 2
    idx = np.arange(len(x))
    assert sorted(set(result.k)) == list(range(2, 10))
    for k, rows in result.groupby("k"):
        labels = rows.cluster.to_numpy()
        membership = np.eye(k)[labels]
        sizes = np.bincount(labels)
        centroid_sq_dists = distances(x, membership.T @ x / sizes[:, None]) ** 2
        sq_dist_sums = sq_dists @ membership
        a = sq_dist_sums[idx, labels] / np.maximum(sizes[labels] - 1, 1)
        b = np.where(membership, np.inf, sq_dist_sums / sizes).min(1)
        table = pd.crosstab(
            labels, embeddings.label.astype(float).to_numpy()
        ).to_numpy()
        joint_pairs, pred_pairs, true_pairs, all_pairs = (
            (n * (n - 1) / 2).sum()
            for n in (table, table.sum(1), table.sum(0), table.sum())
        )
        ari = (joint_pairs - pred_pairs * true_pairs / all_pairs) / (
            (pred_pairs + true_pairs) / 2 - pred_pairs * true_pairs / all_pairs
        )
        expected = (
            centroid_sq_dists[idx, labels].sum(),
            np.where(sizes[labels] > 1, (b - a) / np.maximum(a, b), 0).mean(),
            ari,
        )
        assert_same_rows(rows.iloc[:, 3:].drop_duplicates(), [expected], rel=1e-7)
        assert (centroid_sq_dists.argmin(1) == labels).mean() >= 0.95


def test_recommend_factors(run, db):
    result = run(recommendations.recommend_factors)
    assert_same_rows(result.iloc[:, :3], db.sql(f"FROM {LATEST_RATINGS}"))
    train = result[result.split == "train"]
    test = _get_test_split(result, 0.2, 0.04)

    def relative_rmse(df: pd.DataFrame) -> float:
        return np.linalg.norm(df.rating - df.predicted) / np.linalg.norm(
            df.rating - train.rating.mean()
        )

    is_cold_start = ~test.user_id.isin(train.user_id) | ~test.product_id.isin(
        train.product_id
    )
    assert result.predicted.between(1, 5).all() and np.allclose(
        test.predicted[is_cold_start], train.rating.mean()
    )
    assert relative_rmse(train) <= 0.8 and (
        len(result) < 10_000 or relative_rmse(test) < 1
    ), (relative_rmse(train), relative_rmse(test))


def test_claim_amount_trees_outperform_mean_baseline_on_newer_claims(run):
    result = run(claim_models.claim_amount_trees)
    assert len(result) == 3 and (result.r2 > 0.1).all(), result


def test_symptom_multiclass_roc(run, db, results):
    claims = db.sql(f"SELECT * FROM {CLAIMS} WHERE symp_class_nm IS NOT NULL").df()
    terms = claims.contdesc.map(lambda text: words(text, 2), "ignore").explode()
    is_train = claims.ro_dt < "2022-01-01"
    counts = pd.crosstab(terms.index, terms.to_numpy()).reindex(
        claims.index, fill_value=0
    )
    counts = counts.loc[:, counts[is_train].sum() > 0]
    smoothed = counts[is_train].groupby(claims.symp_class_nm).sum().T + 1
    log_joint = counts[~is_train] @ np.log(smoothed / smoothed.sum()) + np.log(
        claims.symp_class_nm[is_train].value_counts()
    )
    probabilities = np.exp(
        log_joint.sub(np.logaddexp.reduce(log_joint.to_numpy(), axis=1), axis=0)
    ).stack()
    rows, classes = (probabilities.index.get_level_values(level) for level in (0, 1))
    pairs = pd.DataFrame(
        {
            "curve": "class:" + classes,
            "positive": claims.symp_class_nm[rows].to_numpy() == classes,
        }
    )
    pairs["threshold"] = probabilities.round(6).to_numpy()
    curves, aucs = {}, {}
    for name, group in pd.concat([pairs, pairs.assign(curve="micro")]).groupby("curve"):
        cumulative_counts = (
            pd.crosstab(group.threshold, group.positive).iloc[::-1].cumsum()
        )
        curves[name], aucs[name] = cumulative_counts / cumulative_counts.max(), auc(
            group.positive, group.threshold
        )
    macro_auc = np.mean([score for name, score in aucs.items() if name != "micro"])
    loss = -np.log(probabilities[pairs.positive.to_numpy()].clip(1e-15)).mean()
    expected = [
        (n, t, tpr, fpr, aucs[n], macro_auc, loss)
        for n in curves
        for t, fpr, tpr in curves[n].itertuples()
    ]
    assert_same_rows(run(claim_models.symptom_multiclass_roc), expected)
    macro = results.read("macro_curve").toPandas()
    class_curves = [
        np.insert(curve.to_numpy(), 0, 0, axis=0).T
        for name, curve in curves.items()
        if name != "micro"
    ]
    assert set(macro.fpr) == {fpr for curve in class_curves for fpr in curve[0]}
    assert macro.tpr.tolist() == approx(
        np.mean([np.interp(macro.fpr, *curve) for curve in class_curves], axis=0)
    )


def test_safety_forest_report(run, results):
    result = run(claim_models.safety_forest_report)
    test_splits = [
        rows for _, rows in result[result.split == "test"].groupby("repetition")
    ]
    assert [len(rows) for rows in test_splits] == [-(-result.clm_sk.nunique() // 5)] * 5
    assert (result.probability.isna() == (result.split == "train")).all()
    assert all(
        0.1 < a.clm_sk.isin(b.clm_sk).mean() < 0.3
        for a, b in combinations(test_splits, 2)
    )
    assert (
        np.mean([auc(rows.final_target, rows.probability) for rows in test_splits])
        >= 0.65
    )
    losses = [
        -np.log((1 - rows.final_target - rows.probability).abs().clip(1e-15)).mean()
        for rows in test_splits
    ]
    for report in (result, results.read("repetition_report").toPandas()):
        assert_same_rows(
            report[["repetition", "log_loss"]].drop_duplicates(), enumerate(losses)
        )
    assert np.allclose(result.importances.map(sum), 1)
    if len(result) >= 5 * 20_000:
        base_rate = result.final_target.mean()
        assert np.mean(losses) < -base_rate * np.log(base_rate) - (
            1 - base_rate
        ) * np.log(1 - base_rate)
        assert (
            results.read("measure_ranking")
            .where("position = 1")
            .first()
            .measure.startswith("labor")
        )


def test_models_are_independent_of_input_partitioning(
    spark, data_dir, default_result, tmp_path
):
    job_names = """
        ensemble_vote_stack symptom_class_scoring safety_forest_report safety_complaint_triage document_multilabel
        complaint_clusters review_topics similar_words claim_isolation_anomalies load_shape_hierarchy
    """.split()
    for table in ("claims", "documents", "labels", "reviews", "plant_readings"):
        spark.read.parquet(f"{data_dir}/{table}.parquet").repartition(3).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    reruns = map_concurrently(
        spark,
        lambda name: JOBS[name](spark, str(tmp_path)).toPandas(),
        job_names,
        threads=4,
    )
    for name, rerun in zip(job_names, reruns):
        assert_same_rows(rerun, default_result(name).to_pandas(), rel=1e-6)
