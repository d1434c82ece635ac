"""Request-log operators: parsing, validity, exact payload moments and statistics.

Statistics are built from mergeable per-URL moments ``(requests, total, sum of squares,
min, max)`` kept as exact decimals, so one partially aggregated ``groupBy`` gives them
all (a hot URL sends one partial row per map task), and stored moments from earlier
loads merge with new ones by addition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scriptorium.functions.payload import field, log_fields, payload_bytes, payload_unit, payload_well_formed

EXACT = "decimal(38,0)"


def parse_log_lines(log: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Splits raw lines: ``base_url`` (field 0), ``path`` (field 1), ``payload`` (field 3),
    ``unit``, ``bytes`` (null unless valid) and ``valid``, plus the number of fields."""
    fields = log_fields(F.col(line_col))
    parsed = log.select(*keep, F.col(line_col).alias("line"),
                        field(fields, 0).alias("base_url"), field(fields, 1).alias("path"),
                        field(fields, 3).alias("payload"), F.size(fields).alias("n_fields"))
    return (parsed.withColumn("bytes", payload_bytes(F.col("payload")))
            .withColumn("unit", F.when(F.col("bytes").isNotNull(), payload_unit(F.col("payload"))))
            .withColumn("valid", F.col("bytes").isNotNull()))


def invalid_reason(parsed: DataFrame) -> Column:
    """Why a parsed line yields no payload size (null for valid lines)."""
    return (F.when(F.col("valid"), F.lit(None).cast("string"))
            .when(F.col("line") == "", "blank")
            .when(F.col("n_fields") < 4, "too_few_fields")
            .when(payload_well_formed(F.col("payload")), "overflow")
            .otherwise("bad_payload"))


# Sizes are split as x = h * 2^31 + l (h < 2^32, l < 2^31) so that every moment sum
# (of h*h, h*l and l*l, each below 2^64 per row) stays exact in decimal(38,0) for any
# valid payload up to 2^63-1 bytes and up to 2^60 requests per key.
LIMB_BITS = 31
MOMENT_COLUMNS = ["requests", "total_bytes", "sq_hh", "sq_hl", "sq_ll", "min_bytes", "max_bytes"]
MOMENTS_SCHEMA = ("requests long, total_bytes decimal(38,0), sq_hh decimal(38,0), sq_hl decimal(38,0), "
                  "sq_ll decimal(38,0), min_bytes long, max_bytes long")


def _dec(value: int) -> Column:
    return F.lit(str(value)).cast(EXACT)  # as text: a plain literal holds 64 bits only


def floor_div(a: Column, n: Column) -> Column:
    """floor(a / n) for n > 0, exact while the quotient has at most 32 digits."""
    return ((a - F.pmod(a, n)) / n).cast(EXACT)


def payload_moments(valid: DataFrame, keys: tuple[str, ...] = ("base_url",), value: str = "bytes") -> DataFrame:
    """Exact mergeable moments per key: requests, total, limb sums of squares, min, max."""
    x = F.col(value)
    h = F.shiftright(x, LIMB_BITS).cast(EXACT)
    low = x.bitwiseAND(F.lit((1 << LIMB_BITS) - 1)).cast(EXACT)
    return valid.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(x.cast(EXACT)).alias("total_bytes"),
        F.sum(h * h).alias("sq_hh"),
        F.sum(h * low).alias("sq_hl"),
        F.sum(low * low).alias("sq_ll"),
        F.min(value).alias("min_bytes"),
        F.max(value).alias("max_bytes"))


def merge_moments(moments: DataFrame, keys: tuple[str, ...] = ("base_url",)) -> DataFrame:
    """Combines several moment rows of the same key (from loads or micro-batches)."""
    return moments.groupBy(*keys).agg(
        F.sum("requests").alias("requests"),
        *[F.sum(c).cast(EXACT).alias(c) for c in ("total_bytes", "sq_hh", "sq_hl", "sq_ll")],
        F.min("min_bytes").alias("min_bytes"),
        F.max("max_bytes").alias("max_bytes"))


def truncated_mean(total: Column, requests: Column) -> Column:
    """floor(total / requests); the mean never exceeds the largest value, so it fits a long."""
    return floor_div(total.cast(EXACT), requests.cast(EXACT))


def sum_of_squares(sq_hh: Column, sq_hl: Column, sq_ll: Column) -> Column:
    """The plain sum of squares, or null when it does not fit 38 digits."""
    return F.try_add(F.try_add(F.try_multiply(sq_hh, _dec(1 << 2 * LIMB_BITS)),
                               F.try_multiply(sq_hl, _dec(1 << LIMB_BITS + 1))), sq_ll)


def squared_error_over_n(n: Column, s: Column, sq_hh: Column, sq_hl: Column, sq_ll: Column) -> tuple[Column, Column]:
    """sum((x - m)^2) / n about the truncated mean m = floor(s / n), as floor and remainder.

    With r = s - m*n the squared error is q - n*m^2 - 2*m*r. Writing q and m in limbs,
    error = A*2^62 + B*2^32 + C with A, B, C below n*2^65; each of A and B is divided by n
    with its remainder carried into C, so every intermediate fits decimal(38,0) and every
    quotient is at most 2^65 (well inside the 32 integer digits decimal division keeps).
    """
    b62, b32, b31 = _dec(1 << 2 * LIMB_BITS), _dec(1 << LIMB_BITS + 1), _dec(1 << LIMB_BITS)
    m = floor_div(s, n)
    r = (s - m * n).cast(EXACT)
    mh = floor_div(m, b31)
    ml = F.pmod(m, b31).cast(EXACT)
    a = (sq_hh - n * mh * mh).cast(EXACT)
    b = (sq_hl - n * mh * ml).cast(EXACT)
    c = (sq_ll - n * ml * ml - _dec(2) * m * r).cast(EXACT)
    qa, qb = floor_div(a, n), floor_div(b, n)
    ra, rb = (a - qa * n).cast(EXACT), (b - qb * n).cast(EXACT)
    left = (ra * b62 + rb * b32 + c).cast(EXACT)
    return (qa * b62 + qb * b32 + floor_div(left, n)).cast(EXACT), F.pmod(left, n).cast(EXACT)


def truncated_variance(n: Column, s: Column, sq_hh: Column, sq_hl: Column, sq_ll: Column) -> Column:
    """floor(sum((x - m)^2) / n) about the truncated mean m = floor(s / n), exact."""
    return squared_error_over_n(n, s, sq_hh, sq_hl, sq_ll)[0]


def with_centred_moments(moments: DataFrame) -> DataFrame:
    """Adds the exact parts of mean and spread: the mean is ``mean + over_mean / n``, and
    the mean squared distance from ``mean`` is ``variance + variance_rest / n``."""
    n, s = F.col("requests").cast(EXACT), F.col("total_bytes").cast(EXACT)
    variance, rest = squared_error_over_n(n, s, *[F.col(c).cast(EXACT) for c in ("sq_hh", "sq_hl", "sq_ll")])
    mean = floor_div(s, n)
    return moments.select("*", mean.alias("mean"), (s - mean * n).cast(EXACT).alias("over_mean"),
                          variance.alias("variance"), rest.alias("variance_rest"))


def is_outlier(value: Column, deviations: int) -> Column:
    """Whether ``value`` lies more than so many standard deviations above its mean, exact for
    every valid size. Uses the columns of ``with_centred_moments``.

    With y the distance from the truncated mean, r = over_mean and k = deviations squared,
    the condition is n*y^2 > k*(n*variance + variance_rest) + 2*y*r - (k+1)*r^2/n. The
    whole part y^2 - k*variance decides alone unless it is near zero, and only then are the
    smaller terms multiplied out, so no product exceeds 38 digits."""
    k = deviations ** 2
    n, r = F.col("requests").cast(EXACT), F.col("over_mean")
    y = (value.cast(EXACT) - F.col("mean")).cast(EXACT)
    whole = (y * y - _dec(k) * F.col("variance")).cast(EXACT)
    near = (whole * n - _dec(k) * F.col("variance_rest") - _dec(2) * y * r).cast(EXACT)
    return (F.when(y <= 0, False)
            .when(F.col("variance") > _dec((1 << 126) // k + 1), False)
            .when(whole > _dec(1 << 65), True)
            .when(whole < _dec(-(k + 1)), False)
            .when(near > 0, True)
            .when(near <= -_dec(k + 1) * n, False)
            .otherwise(near * n > -_dec(k + 1) * r * r))




def moments_to_stats(moments: DataFrame, keys: tuple[str, ...] = ("base_url",), with_requests: bool = False) -> DataFrame:
    """min, max, truncated mean and the population variance about that truncated mean,
    itself truncated, all exact."""
    n = F.col("requests").cast(EXACT)
    s = F.col("total_bytes").cast(EXACT)
    variance = truncated_variance(n, s, F.col("sq_hh").cast(EXACT), F.col("sq_hl").cast(EXACT),
                                  F.col("sq_ll").cast(EXACT))
    cols = [*keys]
    if with_requests:
        cols.append(F.col("requests"))
    cols += [F.col("min_bytes"), F.col("max_bytes"), truncated_mean(s, n).cast("long").alias("mean_bytes"),
             variance.alias("variance_bytes")]
    return moments.select(*cols)


def payload_stats(parsed: DataFrame, with_requests: bool = False) -> DataFrame:
    """Per base URL statistics over the valid lines of a parsed log."""
    valid = parsed.where(F.col("valid"))
    return moments_to_stats(payload_moments(valid), with_requests=with_requests)


def busiest_windows(requests: DataFrame, key: str = "base_url", at: str = "logged_at", value: str = "bytes",
                    seconds: int = 3600) -> DataFrame:
    """For each key, the window of this length with the largest sum of ``value``, wherever it
    starts: ``key, window_start, total_bytes, requests``. Ties go to the earliest start.

    A window is a difference of two running totals, one before its first request and one
    at its end. Time is cut into pieces of a window's length, and each piece is totalled
    together with the next one, so even the busiest key is spread over many tasks."""
    length = seconds * 1_000_000
    moments = requests.groupBy(key, F.unix_micros(at).alias("at")).agg(
        F.sum(F.col(value).cast(EXACT)).cast(EXACT).alias("bytes"), F.count(F.lit(1)).alias("n"))
    piece, nothing = F.floor(F.col("at") / length), F.lit(0).cast(EXACT)

    def event(piece: Column, time: Column, start: Column, ends: bool, amount: Column, n: Column) -> Column:
        return F.struct(piece.alias("piece"), time.alias("time"), start.alias("start"), F.lit(ends).alias("ends"),
                        amount.alias("bytes"), n.alias("n"))

    now, amount, n = F.col("at"), F.col("bytes"), F.col("n")
    events = moments.select(key, F.inline(F.array(
        event(piece, now, now, False, amount, n),
        event(piece - 1, now, F.lit(None).cast("long"), False, amount, n),
        event(piece, now + length, now, True, nothing, F.lit(0).cast("long")))))
    so_far = (Window.partitionBy(key, "piece").orderBy("time", F.desc("ends"))
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    totals = events.select(key, "start", "ends", F.sum("bytes").over(so_far).alias("sum_to"),
                           F.sum("n").over(so_far).alias("n_to"), "bytes", "n").where(F.col("start").isNotNull())

    def between(to: str, own: str) -> Column:
        return F.max(F.when(F.col("ends"), F.col(to))) - F.max(F.when(~F.col("ends"), F.col(to) - F.col(own)))

    windows = totals.groupBy(key, "start").agg(between("sum_to", "bytes").cast(EXACT).alias("total_bytes"),
                                               between("n_to", "n").alias("requests"))
    best = windows.groupBy(key).agg(F.max(F.struct("total_bytes", (-F.col("start")).alias("before"), "requests")).alias("w"))
    return best.select(key, F.timestamp_micros(-F.col("w.before")).alias("window_start"), "w.total_bytes", "w.requests")
