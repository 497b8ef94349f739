"""Cluster the observations by the standardised logarithms of their five measures.

A single aggregation bins the records into a coarse grid, and k-means runs on the bounded set of
weighted cells. The resulting centroids are then refined on the full dataset, with one aggregation
per iteration, until almost no cluster assignments change.
"""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from coinloom.functions.draws import DEFAULT_SEED
from coinloom.functions.numbers import clamp, is_positive
from coinloom.operators.rows import deduplicate_for_analysis
from coinloom.registry import job
from coinloom.schema import MEASURES, to_ddl
from coinloom.sources.tables import literal_table, read_records
from coinloom.sources.workspace import checkpoint, materialize, output_path, store

# Measured in standard deviations; the grid has at most 13**5 cells.
GRID_STEP, GRID_REACH = 0.5, 3.0
CONVERGENCE_THRESHOLD = 0.98
MAX_ITERATIONS = 100

SEGMENT_SCHEMA = (
    f"segment int, records bigint, {to_ddl(dict.fromkeys(MEASURES, 'double'))}"
)

Point = Sequence[float]


def standardise_measures(records: DataFrame) -> DataFrame:
    """Keep records whose measures are all positive and convert each log measure to a z-score."""
    for name in MEASURES:
        records = records.filter(is_positive(name))
    log_measures = materialize(
        deduplicate_for_analysis(
            records, *(F.log(name).alias(name) for name in MEASURES)
        )
    )
    stats = log_measures.agg(
        *(
            F.struct(F.avg(name), F.stddev_pop(name), F.min(name) < F.max(name))
            for name in MEASURES
        )
    ).first()
    return log_measures.withColumns(
        {
            name: (F.col(name) - mean) / stddev if has_variance else F.lit(0.0)
            for name, (mean, stddev, has_variance) in zip(MEASURES, stats, strict=True)
        }
    )


def cluster_points(
    points: DataFrame, num_segments: int = 6, seed: int = DEFAULT_SEED
) -> tuple[DataFrame, DataFrame]:
    """Return each record's ``segment`` and centroid ``distance``, and each segment's size and mean.

    Segments are numbered from 1 in descending order of size.
    """
    spark = points.sparkSession
    if points.isEmpty():
        assignments = literal_table(
            spark, [], "record_id bigint, segment int, distance double"
        )
        return assignments, literal_table(spark, [], SEGMENT_SCHEMA)

    centroids, clusters = _run_kmeans(
        points, _initialise_centroids(points, num_segments, seed), num_segments
    )
    clusters.sort(key=lambda cluster: (-cluster.records, cluster.lowest_id))
    segment_ids = {
        cluster.cluster: rank for rank, cluster in enumerate(clusters, start=1)
    }
    segment = F.get(
        F.lit([segment_ids.get(index) for index in range(len(centroids))]),
        _nearest_centroid_index(centroids),
    )
    distances = _squared_distances([cluster.mean for cluster in clusters])
    assignments = points.withColumn("segment", segment).select(
        "record_id",
        "segment",
        F.sqrt(F.element_at(distances, F.col("segment"))).alias("distance"),
    )
    summary = (
        (segment_ids[cluster.cluster], cluster.records, *cluster.mean)
        for cluster in clusters
    )
    return assignments, literal_table(spark, summary, SEGMENT_SCHEMA)


def _initialise_centroids(points: DataFrame, k: int, seed: int) -> list[Point]:
    grid_cols = (
        (F.rint(clamp(name, -GRID_REACH, GRID_REACH) / GRID_STEP) * GRID_STEP).alias(
            name
        )
        for name in MEASURES
    )
    # Sort the cells so that the centroids are deterministic across runs.
    cells = (
        points.groupBy(*grid_cols)
        .count()
        .repartition(1)
        .sortWithinPartitions(*MEASURES)
    )
    features = array_to_vector(F.array(*MEASURES)).alias("features")
    # The default solver fails when there are fewer distinct points than clusters.
    k_means = KMeans(
        k=k, seed=seed, weightCol="count", solver="row", maxIter=30, tol=0.01
    )
    model = k_means.fit(checkpoint(cells.select(features, "count")))
    return [centroid.tolist() for centroid in model.clusterCenters()]


def _run_kmeans(
    points: DataFrame, centroids: list[Point], k: int
) -> tuple[list[Point], list[Row]]:
    """Iterate until nearly all assignments are stable, then return centroids and cluster stats."""
    clusters = _compute_cluster_stats(points, centroids, centroids)
    for _ in range(MAX_ITERATIONS):
        next_centroids = [cluster.mean for cluster in clusters]
        can_split = len(next_centroids) < k and any(
            cluster.varies for cluster in clusters
        )
        if can_split:
            next_centroids.append(_find_farthest_point(points, next_centroids))
        next_clusters = _compute_cluster_stats(points, next_centroids, centroids)
        unchanged_count = sum(cluster.stayed for cluster in next_clusters)
        total_count = sum(cluster.records for cluster in next_clusters)
        if not can_split and unchanged_count >= CONVERGENCE_THRESHOLD * total_count:
            return centroids, clusters
        centroids, clusters = next_centroids, next_clusters
    raise RuntimeError(f"The segments did not settle in {MAX_ITERATIONS} passes.")


def _compute_cluster_stats(
    points: DataFrame, centroids: list[Point], previous_centroids: list[Point]
) -> list[Row]:
    """Return a row of statistics for each non-empty cluster, ordered by centroid index."""
    assignments = points.withColumns(
        {
            "cluster": _nearest_centroid_index(centroids),
            "previous": _nearest_centroid_index(previous_centroids),
        }
    )
    clusters = assignments.groupBy("cluster").agg(
        F.count("*").alias("records"),
        F.count_if(F.col("cluster") == F.col("previous")).alias("stayed"),
        F.min("record_id").alias("lowest_id"),
        F.array(*map(F.avg, MEASURES)).alias("mean"),
        F.greatest(*(F.min(name) < F.max(name) for name in MEASURES)).alias("varies"),
    )
    return sorted(clusters.collect())


def _find_farthest_point(points: DataFrame, centroids: list[Point]) -> Point:
    sort_key = F.struct(F.array_min(_squared_distances(centroids)), "record_id")
    return points.agg(F.max_by(F.array(*MEASURES), sort_key)).first()[0]


def _nearest_centroid_index(centroids: list[Point]) -> Column:
    distances = _squared_distances(centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _squared_distances(centroids: list[Point]) -> Column:
    def squared_distance(centroid: Point) -> Column:
        offsets = (
            f"({name} - ({value!r}D))"
            for name, value in zip(MEASURES, centroid, strict=True)
        )
        return F.expr(" + ".join(f"{offset} * {offset}" for offset in offsets))

    return F.array(*map(squared_distance, centroids))


@job
def record_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster the observations into six segments and write each segment's size and centroid."""
    assignments, summary = cluster_points(
        standardise_measures(read_records(spark, data_dir))
    )
    store(summary, output_path(spark, output, "segments"))
    return assignments
