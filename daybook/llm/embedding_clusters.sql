-- Three steps of Lloyd's algorithm on the quantised vectors, each against every centroid.
WITH RECURSIVE points AS (
    SELECT row_number() OVER () AS serial, vec_id,
        [floor(64 * x::DOUBLE)::HUGEINT FOR x IN embedding] AS point
    FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
),
centroids(moves, cluster, centroid) AS (
    SELECT 0, row_number() OVER (ORDER BY sha256('1:' || vec_id), point) - 1 AS number, point
    FROM points
    QUALIFY number < 16
    UNION ALL
    SELECT moves + 1, cluster, coalesce(mean, centroid)
    FROM centroids LEFT JOIN (
        SELECT cluster, list((total - (total % n + n) % n) // n ORDER BY i) AS mean
        FROM (
            SELECT cluster, i, sum(point[i]) AS total, count(*) AS n
            FROM range(1, 65) AS dimensions(i), (
                SELECT point, arg_min(cluster, [list_sum(
                    [(point[j] - centroid[j]) * (point[j] - centroid[j]) FOR j IN range(1, 65)]
                ), cluster]) AS cluster
                FROM points, centroids
                GROUP BY serial, point
            )
            GROUP BY cluster, i
        )
        GROUP BY cluster
    ) USING (cluster)
    WHERE moves < 3
),
nearest AS (
    SELECT vec_id, cluster, centroid, list_sum(
        [(point[j] - centroid[j]) * (point[j] - centroid[j]) FOR j IN range(1, 65)]
    ) AS distance
    FROM points, centroids
    WHERE moves = 3
    QUALIFY row_number() OVER (PARTITION BY serial ORDER BY distance, cluster) = 1
)
SELECT vec_id, cluster::INTEGER AS cluster, distance::BIGINT AS distance,
    (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
    (sum(distance) OVER ())::BIGINT AS inertia,
    sha256(array_to_string(centroid, ',')) AS centroid_sha256,
    count(*) OVER (PARTITION BY cluster) AS cluster_size
FROM nearest
