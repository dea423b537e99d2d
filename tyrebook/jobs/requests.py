"""Validate the raw request log: parse bodies, find resubmissions and late arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tyrebook.jobs.common import JobResult
from tyrebook.operators.ordering import max_of_earlier
from tyrebook.sources.requests import BODY_SCHEMAS, is_json_object


def first_copies(api_requests: DataFrame) -> DataFrame:
    """(endpoint, body, first_id): the smallest request id of every distinct body.

    A grouped minimum aggregates partially on every partition, so a body
    resubmitted millions of times costs one partial row per partition.
    """
    return (api_requests.groupBy("endpoint", "body")
            .agg(F.min("request_id").alias("first_id")))


def validate_request_log(api_requests: DataFrame) -> JobResult:
    """One verdict per request: valid JSON object, earlier identical copy, late arrival.

    ``late`` means some request with a lower id was received later; the
    running maximum of received_at in request order is computed with the
    distributed ``max_of_earlier`` scan, not a single-task window.
    """
    log = api_requests.select("request_id", "endpoint", "received_at", "body")
    valid = is_json_object("body")
    dup = (log.join(first_copies(log), ["endpoint", "body"], "inner")
           .select("request_id", F.when(F.col("first_id") < F.col("request_id"),
                                        F.col("first_id")).alias("duplicate_of")))
    scanned = max_of_earlier(log.select("request_id", "received_at"), "request_id",
                             "received_at", "latest_before")
    late = scanned.select("request_id", F.coalesce(F.col("received_at") < F.col("latest_before"),
                                                   F.lit(False)).alias("late"))
    result = (log.withColumn("valid", valid)
              .withColumn("reason", F.when(~valid, F.lit("bad json")))
              .join(dup, "request_id").join(late, "request_id")
              .select("request_id", "endpoint", "valid", "reason", "duplicate_of", "late"))
    outputs = {"quarantine": log.where(~valid).withColumn("reason", F.lit("bad json"))}
    for endpoint, schema in BODY_SCHEMAS.items():
        name = "valid_" + endpoint.replace("/", "_")
        outputs[name] = (log.where((F.col("endpoint") == endpoint) & valid)
                         .select("request_id", "received_at",
                                 F.from_json("body", schema).alias("body")))
    return JobResult(result, outputs)


# Reference SQL (DuckDB) of the verdicts.
VALIDATE_REQUEST_LOG_SQL = """
with r as (
  select request_id, endpoint, received_at,
    (case when json_valid(body) then json_type(body) = 'OBJECT' else false end) as valid,
    min(request_id) over (partition by endpoint, body) as first_id,
    max(received_at) over (order by request_id rows between unbounded preceding and 1 preceding)
      as latest_before
  from api_requests)
select request_id, endpoint, valid, case when not valid then 'bad json' end as reason,
  case when first_id < request_id then first_id end as duplicate_of,
  coalesce(received_at < latest_before, false) as late
from r
"""
