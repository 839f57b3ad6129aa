"""Feature, regression and PCA jobs over the cleaned ranking table."""

from __future__ import annotations

from functools import partial
from itertools import combinations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwise.operators import features as fx
from rankwise.operators.models import (coefficients, fit_forest, fit_linear, least_squares, linear_value, load_pipeline, moments,
                                       regression_metrics, regression_pipeline, stable_layout, tree_summaries)
from rankwise.operators.pca import covariance_eigen_shares
from rankwise.operators.split import fold_of, is_train, with_split
from rankwise.plans.cleaning import clean
from rankwise.plans.cleaning_jobs import cleaned_table
from rankwise.plans.modeling import (evaluate, evaluation_row, minmax_train_only, model_frame,
                                     pca_fit, pca_inputs, pca_project, scaled_features)
from rankwise.session import output_path, reliable_checkpoint, run_path
from rankwise.sources import store
from rankwise.sources.csv_io import write_csv
from rankwise.sources.tables import rankings, raw_rankings, wide_rankings
from rankwise.spec import (FEATURE_COLUMNS, FEATURE_TERMS, KEY, LABEL, NUMBER_COLUMNS,
                           PCA_COLUMNS)


def _frame(spark: SparkSession, base_dir: str) -> DataFrame:
    return reliable_checkpoint(model_frame(cleaned_table(spark, base_dir)))


def minmax_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    return scaled_features(cleaned_table(spark, base_dir)).select(KEY, *FEATURE_COLUMNS)


def minmax_scale_train_only(spark: SparkSession, base_dir: str) -> DataFrame:
    return minmax_train_only(cleaned_table(spark, base_dir))


def assemble(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five scaled features of every cleaned row as one array; NULL or NaN fails."""
    scaled = scaled_features(cleaned_table(spark, base_dir))
    return fx.assemble(scaled, FEATURE_COLUMNS, "features").select(KEY, "features")


def assemble_skip_invalid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw numeric columns as arrays, rows with a NULL or NaN left out."""
    rows = rankings(spark, base_dir)
    return fx.assemble(rows, NUMBER_COLUMNS, "features", handle_invalid="skip").select(KEY, "features")


def l2_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    return fx.l2_normalize(assemble(spark, base_dir), "features", "features_unit").select(
        KEY, "features_unit")


def vector_to_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return fx.vector_to_text(assemble(spark, base_dir), "features", "features_text").select(
        KEY, "features_text")


def first_feature_rounded(spark: SparkSession, base_dir: str) -> DataFrame:
    return fx.vector_element(assemble_skip_invalid(spark, base_dir), "features", 0, 3,
                             "first_value").select(KEY, "first_value")


def standard_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    cleaned = cleaned_table(spark, base_dir)
    outs = [f"{c}_std" for c in PCA_COLUMNS]
    return fx.standard_scale(cleaned, PCA_COLUMNS, outs).select(KEY, *outs)


def train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """The split needs only the keys, and cleaning keeps every one of them."""
    return with_split(raw_rankings(spark, base_dir).select(KEY).distinct())


def split_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return train_test_split(spark, base_dir).groupBy("split").agg(F.count("*").alias("n_rows"))


def describe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of the label and scaled features
    over the training rows, one row per column, from a single aggregate."""
    train = scaled_features(cleaned_table(spark, base_dir)).where(is_train())
    cols = [LABEL] + FEATURE_COLUMNS
    stats = F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.count(c).alias("n"),
        F.avg(F.col(c).cast("double")).alias("mean"),
        F.stddev_samp(F.col(c).cast("double")).alias("stddev"),
        F.min(F.col(c).cast("double")).alias("min"), F.max(F.col(c).cast("double")).alias("max"))
        for c in cols])
    return train.agg(stats.alias("s")).select(F.inline("s"))


def linreg_evaluate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out RMSE and R² of least squares of year on the five scaled features."""
    frame = _frame(spark, base_dir)
    _, pred = evaluate(frame, "linear")
    return evaluation_row(frame, pred)


def forest_evaluate(spark: SparkSession, base_dir: str) -> DataFrame:
    frame = _frame(spark, base_dir)
    _, pred = evaluate(frame, "forest")
    return evaluation_row(frame, pred)


def linreg_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    frame = _frame(spark, base_dir)
    model = fit_linear(frame.where("is_train"))
    return spark.createDataFrame(coefficients(model, FEATURE_TERMS), "term string, value double")


def linreg_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    frame = _frame(spark, base_dir)
    _, pred = evaluate(frame, "linear")
    return pred.select(KEY, "prediction", LABEL)


def forest_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    frame = _frame(spark, base_dir)
    _, pred = evaluate(frame, "forest")
    return pred.select(KEY, "prediction", LABEL)


def forest_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per tree of the 20-tree forest: depth, node count and weight."""
    frame = _frame(spark, base_dir)
    model = fit_forest(frame.where("is_train"))
    return spark.createDataFrame(tree_summaries(model),
                                 "tree int, depth int, num_nodes int, weight double")


def _export(spark: SparkSession, base_dir: str, model: str) -> DataFrame:
    frame = _frame(spark, base_dir)
    _, pred = evaluate(frame, model)
    out = pred.select(KEY, "prediction", LABEL,
                      fx.array_to_text(vector_to_array("features")).alias("features"))
    out = reliable_checkpoint(out)
    store.commit(spark, output_path(spark, f"{model}-predictions"), out, partial(write_csv, single_file=True))
    return out


def linreg_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test predictions with label and features text, also published as one CSV file in
    place of the last run's."""
    return _export(spark, base_dir, "linear")


def forest_export(spark: SparkSession, base_dir: str) -> DataFrame:
    return _export(spark, base_dir, "forest")


def regression_metrics_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return regression_metrics(linreg_predict(spark, base_dir), LABEL, "prediction")


def residuals_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    pred = linreg_predict(spark, base_dir)
    err = F.col("prediction") - F.col(LABEL)
    return pred.groupBy(LABEL).agg(F.count("*").alias("n"), F.avg(err).alias("bias"),
                                   F.sqrt(F.avg(err * err)).alias("rmse"))


def cross_validate_linear(spark: SparkSession, base_dir: str, folds: int = 5) -> DataFrame:
    """Five-fold cross-validation; a fold is the key hash modulo 5."""
    frame = _frame(spark, base_dir).withColumn("fold", fold_of(KEY, folds=folds))
    parts = []
    for k in range(folds):
        model = fit_linear(frame.where(F.col("fold") != k))
        m = regression_metrics(model.transform(frame.where(F.col("fold") == k)))
        parts.append(m.select(F.lit(k).alias("fold"), F.col("n").alias("n_test"), "rmse", "r2"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def forest_settings_search(spark: SparkSession, base_dir: str) -> DataFrame:
    frame = _frame(spark, base_dir)
    train = reliable_checkpoint(stable_layout(frame.where("is_train")))
    test = frame.where("NOT is_train")
    parts = []
    for bins in (32, 64, 190):
        for depth in (3, 5, 8):
            model = fit_forest(train, laid_out=True, max_bins=bins, max_depth=depth)
            m = regression_metrics(model.transform(test))
            parts.append(m.select(F.lit(bins).alias("max_bins"), F.lit(depth).alias("max_depth"),
                                  "rmse", "r2"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def score_all_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch scoring of every cleaned row with the model fitted on training rows,
    written as a parquet table."""
    frame = _frame(spark, base_dir)
    model = fit_linear(frame.where("is_train"))
    scored = model.transform(frame).select(
        KEY, F.when(F.col("is_train"), F.lit("train")).otherwise(F.lit("test")).alias("split"),
        "prediction")
    path = run_path(spark, "scores")
    scored.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def reusable_linear_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit assembly + normalizer + least squares as one unit, save, reload, score."""
    scaled = scaled_features(cleaned_table(spark, base_dir)).select(
        KEY, LABEL, *FEATURE_COLUMNS, F.col(LABEL).cast("double").alias("label"),
        is_train().alias("is_train"))
    scaled = reliable_checkpoint(scaled)
    fitted = regression_pipeline(FEATURE_COLUMNS, "linear").fit(scaled.where("is_train"))
    path = run_path(spark, "linear-model")
    fitted.write().overwrite().save(path)
    reloaded = load_pipeline(path)
    return reloaded.transform(scaled.where("NOT is_train")).select(KEY, "prediction", LABEL)


def compare_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean once, then fit both models as reusable units on one split."""
    from rankwise.operators.cleaning import null_counts

    cleaned = clean(wide_rankings(spark, base_dir)).cleaned
    null_counts(cleaned).write.parquet(run_path(spark, "cleaned-null-counts"))
    scaled = scaled_features(cleaned).select(
        KEY, *FEATURE_COLUMNS, F.col(LABEL).cast("double").alias("label"),
        is_train().alias("is_train"))
    scaled = reliable_checkpoint(scaled)
    train = scaled.where("is_train")
    test = scaled.where("NOT is_train")
    rows = []
    for name, kw in (("linear", {}), ("forest", {"max_bins": 32})):
        pipe = regression_pipeline(FEATURE_COLUMNS, name, **kw)
        fitted = pipe.fit(stable_layout(train) if name == "forest" else train)
        m = regression_metrics(fitted.transform(test))
        rows.append(m.select(F.lit(name).alias("model"), "n", "rmse", "r2"))
    n_train = train.dropna(subset=FEATURE_COLUMNS).count()
    out = rows[0].unionByName(rows[1])
    return out.select("model", F.lit(n_train).cast("bigint").alias("n_train"),
                      F.col("n").cast("bigint").alias("n_test"), "rmse", "r2")


def compare_feature_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out error of least squares for every non-empty set of the five features.

    One pass over the training rows gives the moments that all sets' models follow from, and
    one over the test rows the errors of all of them. Features that are constant or follow
    from others get the smallest coefficients that fit.
    """
    frame = _frame(spark, base_dir).withColumnsRenamed(dict(zip(FEATURE_COLUMNS, FEATURE_TERMS)))
    features = fx.select_features(frame, FEATURE_TERMS, keep=("label", "is_train"))
    sets = [places for n in range(1, 6) for places in combinations(range(2, 7), n)]
    means, products = moments(features.where("is_train"), [*FEATURE_TERMS, "label"])
    label = F.col("label")
    errors = []
    for places in sets:
        names = fx.select_features(features, places).columns
        intercept, slopes = least_squares(means, products, [FEATURE_TERMS.index(n) for n in names])
        errors.append(F.avg(F.pow(label - linear_value(intercept, slopes, names), 2)))
    rows = F.array(*[F.struct(F.lit(",".join(features.columns[p] for p in places)).alias("features"),
                              F.lit(len(places)).alias("n_features"), e.alias("mse")) for places, e in zip(sets, errors)])
    found = features.where("not is_train").agg(rows.alias("sets"), F.var_pop(label).alias("spread"))
    return found.select(F.inline("sets"), "spread").select(
        "features", "n_features", F.sqrt("mse").alias("rmse"),
        F.when(F.col("spread") > 0, 1 - F.col("mse") / F.col("spread")).alias("r2"))


def _pca(spark: SparkSession, base_dir: str):
    std = reliable_checkpoint(pca_inputs(cleaned_table(spark, base_dir)))
    loadings, shares = pca_fit(std)
    return std, loadings, shares


def pca_rankings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every cleaned row projected on its three principal components; the loadings
    and variance shares are written beside the scores."""
    std, loadings, shares = _pca(spark, base_dir)
    path = run_path(spark, "pca")
    _loadings_df(spark, loadings).write.parquet(f"{path}/loadings")
    _shares_df(spark, shares).write.parquet(f"{path}/explained_variance")
    return pca_project(std, loadings, 3)


def _loadings_df(spark, loadings) -> DataFrame:
    rows = [(k + 1, f, float(loadings[i, k])) for k in range(loadings.shape[1])
            for i, f in enumerate(PCA_COLUMNS)]
    return spark.createDataFrame(rows, "component int, feature string, loading double")


def _shares_df(spark, shares) -> DataFrame:
    return spark.createDataFrame([(k + 1, float(s)) for k, s in enumerate(shares)],
                                 "component int, share double")


def pca_loadings(spark: SparkSession, base_dir: str) -> DataFrame:
    _, loadings, _ = _pca(spark, base_dir)
    return _loadings_df(spark, loadings)


def pca_explained_variance(spark: SparkSession, base_dir: str) -> DataFrame:
    _, _, shares = _pca(spark, base_dir)
    return _shares_df(spark, shares)


def pca_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    std, loadings, _ = _pca(spark, base_dir)
    return pca_project(std, loadings, 2)


def pca_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-year variance shares, with every statistic taken within the year.

    Covariances are one grouped aggregate and the 3 x 3 eigenvalues are solved in
    closed form per group inside Spark.
    """
    std = pca_inputs(cleaned_table(spark, base_dir), by=[LABEL])
    z = [f"z_{c}" for c in PCA_COLUMNS]
    pairs = [(a, b) for i, a in enumerate(z) for b in z[i:]]
    agg = std.groupBy(LABEL).agg(
        F.count("*").alias("n_rows"),
        *[F.covar_samp(a, b).alias(f"c_{a}_{b}") for a, b in pairs])
    cov = {}
    for a, b in pairs:
        cov[(a, b)] = cov[(b, a)] = f"c_{a}_{b}"
    filled = agg.fillna(0.0, subset=[f"c_{a}_{b}" for a, b in pairs])
    shares = covariance_eigen_shares(filled, cov, z, [LABEL, "n_rows"])
    arr = F.array(*[F.struct(F.lit(k + 1).alias("component"), F.col(f"share_{k + 1}").alias("share"))
                    for k in range(3)])
    return shares.select(LABEL, "n_rows", F.inline(arr)).select(LABEL, "component", "share", "n_rows")


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlations of the cleaned numeric columns, one aggregate pass."""
    cleaned = cleaned_table(spark, base_dir)
    cols = NUMBER_COLUMNS
    pairs = [(a, b) for a in cols for b in cols]
    arr = F.array(*[F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"),
                             F.corr(F.col(a).cast("double"), F.col(b).cast("double")).alias("correlation"))
                    for a, b in pairs])
    out = cleaned.agg(arr.alias("m")).select(F.inline("m"))
    return out.withColumn("correlation", F.when(F.isnan("correlation"), F.lit(None))
                          .otherwise(F.col("correlation")))


def zscore_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cells more than three sample deviations from their year's mean."""
    cleaned = cleaned_table(spark, base_dir)
    st = cleaned.groupBy(LABEL).agg(*[F.avg(c).alias(f"mu_{c}") for c in PCA_COLUMNS],
                                    *[F.stddev_samp(c).alias(f"sd_{c}") for c in PCA_COLUMNS])
    j = cleaned.join(F.broadcast(st), LABEL)  # one row for each ranking year
    cells = F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"),
        F.when(F.col(f"sd_{c}") > 0, (F.col(c) - F.col(f"mu_{c}")) / F.col(f"sd_{c}")).alias("z"))
        for c in PCA_COLUMNS])
    long = j.select(KEY, LABEL, F.inline(cells))
    return long.where(F.abs("z") > 3).select(KEY, "column_name", LABEL, "value", "z")
