"""Reference SQL (DuckDB dialect) for the final results of the log streams."""

from scriptorium.plans.logs_sql import PARSED

PAYLOAD_STATS_STREAMING_SQL = "with " + PARSED + """
select base_url, count(*) as requests, min(bytes) as min_bytes, max(bytes) as max_bytes,
       cast(sum(bytes::hugeint) // count(*) as bigint) as mean_bytes,
       cast(cast(sum(power_h) as hugeint) // count(*) as decimal(38,0)) as variance_bytes
from (select v.*, (bytes::hugeint - m.mean) * (bytes::hugeint - m.mean) as power_h
      from valid v join (select base_url, sum(bytes::hugeint) // count(*) as mean from valid group by base_url) m
      using (base_url))
group by base_url
"""

PAYLOAD_STATS_WINDOWED_STREAM_SQL = "with " + PARSED + """
select base_url, date_trunc('hour', logged_at) as window_start, count(*) as requests,
       cast(sum(bytes::hugeint) as decimal(38,0)) as total_bytes
from valid where logged_at is not null and received_at <= logged_at + interval 2 hour
group by all
"""
