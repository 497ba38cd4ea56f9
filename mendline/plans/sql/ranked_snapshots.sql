WITH described AS (
    SELECT put_id, try_cast(try(decode(content)) AS JSON) AS body, body ->> 'DBInstanceIdentifier' AS instance,
           body ->> 'DBSnapshotArn' AS snapshot_arn, body ->> 'SnapshotCreateTime' AS written,
           try_strptime(written, '%Y-%m-%dT%H:%M:%SZ') AS create_time
    FROM {{current_objects}}
    WHERE bucket_name = 'snapshots'
)
SELECT instance, snapshot_arn, create_time, count(*) OVER (PARTITION BY instance) AS snapshots, body,
       row_number() OVER (PARTITION BY instance ORDER BY create_time DESC, snapshot_arn DESC, put_id DESC) AS age
FROM described
WHERE instance IS NOT NULL AND snapshot_arn IS NOT NULL AND strftime(create_time, '%Y-%m-%dT%H:%M:%SZ') = written
