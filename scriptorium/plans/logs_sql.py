"""Reference SQL (DuckDB dialect) stating what the request-log jobs return.

``PARSED`` splits each line on commas and derives the payload size with a 128-bit
integer, so validity (at most 2^63-1 bytes) and the moments are checked exactly.
"""

PARSED = r"""
parsed as (
  select line_id, shard, logged_at, received_at, line, f, len(f) as n_fields,
         f[1] as base_url, case when len(f) >= 2 then f[2] end as path,
         case when len(f) >= 4 then f[4] end as payload,
         case when len(f) >= 4 and regexp_full_match(f[4], '[0-9]+(B|KB|MB)') then
           case when length(regexp_extract(f[4], '^([0-9]+)', 1)) > 30 then null
                when try_cast(regexp_extract(f[4], '^([0-9]+)', 1) as hugeint)
                     * (case regexp_extract(f[4], '(B|KB|MB)$', 1) when 'B' then 1 when 'KB' then 1024 else 1048576 end)
                     <= 9223372036854775807
                then cast(try_cast(regexp_extract(f[4], '^([0-9]+)', 1) as hugeint)
                     * (case regexp_extract(f[4], '(B|KB|MB)$', 1) when 'B' then 1 when 'KB' then 1024 else 1048576 end) as bigint)
           end end as bytes
  from (select *, string_split(line, ',') as f from request_log)
),
valid as (select * from parsed where bytes is not null)
"""

_STATS = """
select base_url, min(bytes) as min_bytes, max(bytes) as max_bytes,
       cast(sum(bytes::hugeint) // count(*) as bigint) as mean_bytes,
       cast(cast(sum(power_h) as hugeint) // count(*) as decimal(38,0)) as variance_bytes
from (select v.*, (bytes::hugeint - m.mean) * (bytes::hugeint - m.mean) as power_h
      from {src} v join (select base_url, sum(bytes::hugeint) // count(*) as mean from {src} group by base_url) m
      using (base_url))
group by base_url
"""

PAYLOAD_STATS_SQL = "with " + PARSED + _STATS.format(src="valid")

PARSE_LOG_LINES_SQL = "with " + PARSED + """
select line_id, base_url, path, payload, bytes, bytes is not null as valid from parsed
"""

INVALID_LOG_LINES_SQL = "with " + PARSED + """
select line_id, shard, line,
  case when line = '' then 'blank' when n_fields < 4 then 'too_few_fields'
       when regexp_full_match(payload, '[0-9]+(B|KB|MB)') then 'overflow' else 'bad_payload' end as reason
from parsed where bytes is null
"""

LOG_INGEST_REPORT_SQL = "with " + PARSED + """,
r as (select *, cast(received_at as date) as received_day,
        case when logged_at is not null and row_number() over (partition by shard, logged_at, line
             order by received_at, line_id) > 1 then 1 else 0 end as redelivered from parsed)
select shard, received_day, count(*) as lines, count(*) filter (where bytes is null) as invalid_lines,
  count(*) filter (where received_at > logged_at + interval 1 hour) as late_lines,
  count(*) filter (where logged_at is null) as missing_time, sum(redelivered) as redelivered_lines
from r group by shard, received_day
"""

PAYLOAD_UNIT_MIX_SQL = "with " + PARSED + """
select base_url,
  count(*) filter (where bytes is not null and payload like '%B' and payload not like '%KB' and payload not like '%MB') as b_lines,
  count(*) filter (where bytes is not null and payload like '%KB') as kb_lines,
  count(*) filter (where bytes is not null and payload like '%MB') as mb_lines,
  count(*) filter (where bytes is null) as invalid_lines
from parsed where line <> '' group by base_url
"""

PAYLOAD_STATS_HOURLY_SQL = "with " + PARSED + """
select base_url, date_trunc('hour', logged_at) as hour_start, count(*) as requests,
  cast(sum(bytes::hugeint) as decimal(38,0)) as total_bytes, min(bytes) as min_bytes, max(bytes) as max_bytes,
  cast(sum(bytes::hugeint) // count(*) as bigint) as mean_bytes
from valid where logged_at is not null group by all
"""

PAYLOAD_STATS_DAY_OVER_DAY_SQL = "with " + PARSED + """,
d as (select base_url, cast(logged_at as date) as day, count(*) as requests,
        cast(sum(bytes::hugeint) // count(*) as bigint) as mean_bytes
      from valid where logged_at is not null group by all)
select a.base_url, a.day, a.requests, a.mean_bytes, b.requests as requests_prev, b.mean_bytes as mean_bytes_prev
from d a join d b on a.base_url = b.base_url and b.day = a.day - 1
"""

TOP_URLS_BY_BYTES_SQL = "with " + PARSED + """
select cast(rank as integer) as rank, base_url, total_bytes, requests from (
  select row_number() over (order by total_bytes desc, base_url) as rank, * from (
    select base_url, cast(sum(bytes::hugeint) as decimal(38,0)) as total_bytes, count(*) as requests
    from valid group by base_url)) where rank <= 20
"""

PAYLOAD_HISTOGRAM_SQL = "with " + PARSED + """
select base_url, cast(case when bytes = 0 then -1 else length(bin(bytes)) - 1 end as integer) as bucket,
  count(*) as requests from valid group by all
"""

PAYLOAD_OUTLIERS_SQL = "with " + PARSED + """,
s as (select base_url, count(*)::hugeint as n, sum(bytes::hugeint) as s, sum(bytes::hugeint * bytes::hugeint) as q
      from valid group by base_url having count(*) >= 30)
select line_id, v.base_url, bytes, cast(s.s as double) / cast(n as double) as url_mean,
  sqrt(greatest(0, cast(q as double) / cast(n as double) - pow(cast(s.s as double) / cast(n as double), 2))) as url_stddev
from valid v join s using (base_url)
where n * bytes - s.s > 0 and (n * bytes - s.s) * (n * bytes - s.s) > 9 * (n * q - s.s * s.s)
"""

URL_CASE_VARIANTS_SQL = "with " + PARSED + """,
u as (select base_url, count(*) as lines,
        regexp_replace(lower(trim(base_url, ' ')), '/$', '') as normalized_url from parsed where line <> '' group by base_url)
select base_url, normalized_url, lines from u
where normalized_url in (select normalized_url from u group by normalized_url having count(*) >= 2)
"""

PAYLOAD_STATS_EVENTS_SQL = """
with valid as (
  select 'http://' || event_type || '.example.com' as base_url,
         cast(floor(value) as hugeint) * (case event_id % 3 when 0 then 1 when 1 then 1024 else 1048576 end) as b
  from events
  where event_type is not null and value is not null and event_id is not null and not isnan(value)
    and value >= 0 and value < 9.223372036854775807e18),
v2 as (select base_url, cast(b as bigint) as bytes from valid where b <= 9223372036854775807)
""" + _STATS.format(src="v2")

PEAK_PAYLOAD_HOUR_SQL = "with " + PARSED + """,
d as (select distinct shard, logged_at, line, base_url, bytes from valid where logged_at is not null),
w as (select base_url, logged_at as window_start, sum(bytes::hugeint) over h as total_bytes, count(*) over h as requests
      from d window h as (partition by base_url order by logged_at
                          range between current row and interval 3599999999 microseconds following))
select base_url, window_start, total_bytes::decimal(38,0) as total_bytes, requests from w
qualify row_number() over (partition by base_url order by total_bytes desc, window_start) = 1
"""
