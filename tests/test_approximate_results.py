"""Test that approximate jobs match brute-force results within their documented error bounds."""

import numpy as np
import pytest

from tests.support import run_sql, view
from wellsift.jobs import capping, exploring, filling, profiling, profiling_sql
from wellsift.plans.cleaning import SIMILARITY_ERROR
from wellsift.sources.stages import Stage
from wellsift.waterpoints import MEASUREMENTS


def rank_error(values, estimate: float, probability: float) -> float:
    """Return the rank error of a quantile estimate as a fraction of the number of values."""
    return max(
        (values < estimate).mean() - probability,
        probability - (values <= estimate).mean(),
    ) - 1 / len(values)


def standardised_points(data_dir: str):
    complete_rows = view(data_dir, "train")[list(MEASUREMENTS)].dropna()
    return (complete_rows - complete_rows.mean()) / complete_rows.std(ddof=0)


def test_approx_profile_is_close_to_exact_profile(spark, odd_dir):
    approx_profile = (
        profiling.approx_column_profile(spark, odd_dir).toPandas().set_index("feature")
    )
    raw = run_sql(odd_dir, "FROM waterpoints").to_pandas()
    for exact in (
        run_sql(odd_dir, profiling_sql.COLUMN_OVERVIEW).to_pandas().itertuples()
    ):
        approx = approx_profile.loc[exact.feature]
        assert approx.n_filled == exact.n_filled
        assert approx.n_distinct == pytest.approx(exact.n_distinct, rel=0.05)
        assert np.isnan(approx.q25) == np.isnan(exact.q25)
        if not np.isnan(approx.q25):
            values = raw[exact.feature][np.isfinite(raw[exact.feature])]
            assert (
                max(
                    rank_error(values, approx.q25, 0.25),
                    rank_error(values, approx.q75, 0.75),
                )
                < 0.01
            )


def test_approx_outlier_limits_are_accurate_and_applied(spark, odd_dir, tmp_path):
    report = capping.cap_outliers_approx(spark, odd_dir, str(tmp_path)).collect()
    train = view(odd_dir, "train")
    capped = (
        Stage(spark, str(tmp_path), "capped")
        .current()
        .table("measures")
        .orderBy("id")
        .toPandas()
    )
    for row in report:
        values = train[row.feature].dropna()
        assert (
            max(
                rank_error(values, row.lower_limit, 0.01),
                rank_error(values, row.upper_limit, 0.99),
            )
            < 0.001
        )
        assert (row.n_raised, row.n_lowered) == (
            (values < row.lower_limit).sum(),
            (values > row.upper_limit).sum(),
        )
        np.testing.assert_array_equal(
            capped[row.feature],
            train[row.feature].clip(row.lower_limit, row.upper_limit),
        )


def test_imputes_all_missing_values_from_approx_nearest_neighbours(
    spark, small_dir, either_method
):
    tables = {
        name: view(small_dir, name)[list(MEASUREMENTS)] for name in ("train", "scoring")
    }
    imputations = filling.fill_measures_nearest(spark, small_dir).collect()
    train = tables["train"]
    scaled = {name: table / train.std(ddof=0) for name, table in tables.items()}
    donors, (rel_tol, abs_tol) = (
        np.ma.masked_invalid(scaled["train"].to_numpy()),
        SIMILARITY_ERROR,
    )
    assert len(imputations) == sum(
        table.isna().sum().sum() for table in tables.values()
    )
    for row in imputations:
        point = np.ma.masked_invalid(scaled[row.dataset].loc[row.id].to_numpy())
        values = train[row.feature].to_numpy()
        distances = np.sqrt(np.square(donors - point).mean(axis=1)).filled(np.inf)
        donor_indices = train.index.searchsorted(row.donor_ids)
        assert len(set(donor_indices)) == 5 and row.value == pytest.approx(
            values[donor_indices].mean()
        )
        assert (
            distances[donor_indices].max()
            <= (1 + rel_tol) * np.sort(distances[~np.isnan(values)])[4] + abs_tol
        )


def test_principal_components_decompose_covariance_matrix(spark, small_dir):
    report = exploring.pca_components(spark, small_dir).toPandas()
    loadings = report.pivot(index="component", columns="feature", values="loading")[
        list(MEASUREMENTS)
    ].to_numpy()
    variances = 7 * report.groupby("component").variance_ratio.first().to_numpy()
    points = standardised_points(small_dir)
    assert loadings.T * variances @ loadings == pytest.approx(
        points.cov(ddof=0).to_numpy()
    )
    assert (np.diff(variances) <= 0).all() and (
        loadings.max(axis=1) > -loadings.min(axis=1)
    ).all()

    scores = exploring.pca_biplot_scores(spark, small_dir).orderBy("id").toPandas()
    assert scores[["pc1", "pc2"]].to_numpy() == pytest.approx(
        points.to_numpy() @ loadings[:2].T
    )
    assert np.ptp(scores.pc1_scaled) == pytest.approx(1)


def test_clustering_metrics_match_definitions(spark, small_dir):
    sweep = exploring.cluster_count_sweep(spark, small_dir).collect()
    x = standardised_points(small_dir).to_numpy()
    pairwise_sq_distances = np.square(x[:, None] - x).sum(axis=2)
    n = len(x)
    assert [row.k for row in sweep] == list(range(1, 11))
    assert (np.diff([row.inertia for row in sweep]) < 0).all()
    for row in sweep[1:]:
        centroid_sq_distances = np.square(x[:, None] - np.array(row.centres)).sum(
            axis=2
        )
        membership = centroid_sq_distances.argmin(axis=1)[:, None] == np.arange(row.k)
        assert membership.sum(axis=0).tolist() == row.sizes
        assert row.inertia == pytest.approx(centroid_sq_distances.min(axis=1).sum())
        assert (
            sum(x[mask].var(axis=0).sum() * mask.sum() for mask in membership.T)
            > 0.99 * row.inertia
        )
        assert row.calinski_harabasz == pytest.approx(
            (7 * n / row.inertia - 1) * (n - row.k) / (row.k - 1)
        )

        mean_distances = (
            pairwise_sq_distances
            @ membership
            / np.maximum(row.sizes - membership.astype(int), 1)
        )
        intra_cluster = mean_distances[membership]
        inter_cluster = np.where(membership, np.inf, mean_distances).min(axis=1)
        silhouettes = (
            (inter_cluster - intra_cluster)
            / np.maximum(intra_cluster, inter_cluster)
            * (membership @ row.sizes > 1)
        )
        assert row.silhouette == pytest.approx(silhouettes.mean())


def test_dendrogram_merges_all_rows_at_increasing_heights(spark, small_dir):
    nodes = exploring.cluster_dendrogram(spark, small_dir).toPandas()
    x = standardised_points(small_dir)
    leaves, merges = nodes[:32], nodes[32:]
    assert sorted([*merges.left_child, *merges.right_child]) == list(range(62))
    assert (
        leaves.n.sum() == merges.n.max() == len(x)
        and merges.height.is_monotonic_increasing
    )
    between_sum_of_squares = leaves.n @ np.square(np.stack(leaves.centre)).sum(axis=1)
    assert np.square(merges.height).sum() / 2 == pytest.approx(between_sum_of_squares)
    assert between_sum_of_squares > 0.7 * x.size


def test_class_overlap_counts_biplot_points_of_both_classes(spark, small_dir):
    scores = (
        exploring.pca_biplot_scores(spark, small_dir)
        .where("class IN (0, 2)")
        .toPandas()
    )
    cells = [
        np.minimum(20 * (axis - axis.min()) // np.ptp(axis), 19)
        for axis in (scores.pc1, scores.pc2)
    ]
    grid = exploring.pca_class_overlap(spark, small_dir).collect()
    assert {row[:3]: row.n for row in grid} == scores.groupby(
        [scores["class"], *cells]
    ).size().to_dict()
