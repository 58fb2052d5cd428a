"""Jobs that build, store, merge and use a Bloom filter of the names of users in one state.

The members are the names of valid user records whose state equals ``CA``
(ignoring case).  A filter built once and stored can prune later joins: the
activity lines of everyone else are dropped before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.operators.bloom import (
    bloom_build,
    bloom_join,
    bloom_merge,
    bloom_probe,
    bloom_size,
    load_bloom,
    save_bloom,
)
from logmill.plans.common import output_dirs, store_result, write_quarantine
from logmill.plans.records import VALID_ACTIVITY_CTE, VALID_USERS_CTE
from logmill.plans.tables import activity_lines, user_lines
from logmill.session import require_new, run_dir
from logmill.sources.records import equals_ignore_case, parse_activity_lines, parse_user_lines

MEMBER_STATE = "CA"

# Pairs of a CA user line and an activity line of the same name (filter then join).
CA_USER_ACTIVITY_LINE_PAIRS_SQL = f"""WITH {VALID_USERS_CTE}, {VALID_ACTIVITY_CTE}
SELECT a.name, u.line AS user_line, a.line AS log_line
FROM valid_activity a JOIN valid_users u ON a.name = u.name
WHERE lower(u.state) = lower('{MEMBER_STATE}')"""


def _in_state(state: str):
    return equals_ignore_case("state", state)


def member_names(spark: SparkSession, tables_dir: str, state: str = MEMBER_STATE) -> DataFrame:
    """Names of valid user records in ``state`` (ignoring case), repeats kept."""
    users = parse_user_lines(user_lines(spark, tables_dir), keep=["name", "state"])[0]
    return users.filter(_in_state(state)).select("name")


def sized_member_filter(
    spark: SparkSession, tables_dir: str, fpp: float = 0.01, state: str = MEMBER_STATE, hash: str = "xxhash64"
) -> DataFrame:
    """The member filter sized for the number of distinct members at false-positive rate ``fpp``."""
    members = member_names(spark, tables_dir, state)
    n = members.distinct().count()
    num_bits, num_hashes = bloom_size(n, fpp)
    return bloom_build(members, "name", num_bits, num_hashes, hash)


def bloom_filter_build_job(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    num_bits: int = 1000,
    num_hashes: int = 5,
    hash: str = "xxhash64",
    state: str = MEMBER_STATE,
) -> DataFrame:
    """Build the filter of member names (partial filters per task, merged by OR) and store it.

    Replaces an existing output folder.  Returns the stored filter table.
    """
    out = out_dir or f"{run_dir(spark, 'bloom_filter_build_job')}/filter"
    members = member_names(spark, tables_dir, state)
    save_bloom(bloom_build(members, "name", num_bits, num_hashes, hash), out, mode="overwrite")
    return load_bloom(spark, out)


def bloom_filter_round_trip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the member filter, store it (replacing the folder) and load it back unchanged."""
    out = out_dir or f"{run_dir(spark, 'bloom_filter_round_trip')}/filter"
    members = member_names(spark, tables_dir)
    save_bloom(bloom_build(members, "name"), out, mode="overwrite")
    return load_bloom(spark, out)


def bloom_filter_merge(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    num_bits: int = 1000,
    num_hashes: int = 5,
    hash: str = "xxhash64",
) -> DataFrame:
    """Build one member filter per user file, merge them by union and store the result.

    The per-file filters come out of a single aggregation keyed by file and word.
    The merged filter equals a single build over all members.
    """
    out = out_dir or f"{run_dir(spark, 'bloom_filter_merge')}/filter"
    users = parse_user_lines(user_lines(spark, tables_dir), keep=["file", "name", "state"])[0]
    members = users.filter(_in_state(MEMBER_STATE))
    per_file = bloom_build(members, "name", num_bits, num_hashes, hash, group_by=["file"])
    # A filter without members, so that there is one to merge even if no file has any.
    empty = bloom_build(members.limit(0), "name", num_bits, num_hashes, hash).withColumn("file", F.lit(""))
    merged = bloom_merge(per_file.unionByName(empty), how="union", group_col="file")
    save_bloom(merged, out, mode="overwrite")
    return load_bloom(spark, out)


def bloom_join_job(
    spark: SparkSession,
    tables_dir: str,
    filter_dir: str | None = None,
    out_dir: str | None = None,
    quarantine_dir: str | None = None,
) -> DataFrame:
    """Join CA users to their activity lines, pruning both inputs with the stored member filter.

    ``filter_dir`` is a filter written by :func:`bloom_filter_build_job`; without one the
    filter is built and stored first.  The state is re-checked, so the rows equal
    filtering users by state and then joining.  Writes ``user line<TAB>log line``; the
    output folder must not exist.  Returns ``name, user_line, log_line``.
    """
    out, quarantine = output_dirs(spark, "bloom_join_job", out_dir, quarantine_dir)
    require_new(spark, out, f"{out.rstrip('/')}_table")
    if filter_dir is None:
        filter_dir = f"{out}_filter"
        bloom_filter_build_job(spark, tables_dir, filter_dir)
    bloom = load_bloom(spark, filter_dir)
    users, bad_users = parse_user_lines(user_lines(spark, tables_dir), keep=["name", "state", "line"])
    logs, bad_logs = parse_activity_lines(activity_lines(spark, tables_dir), keep=["name", "line"])
    users = users.withColumnRenamed("line", "user_line")
    logs = logs.withColumnRenamed("line", "log_line")
    pairs = bloom_join(users, logs, "name", bloom, predicate=_in_state(MEMBER_STATE), exact=True).select(
        "name", "user_line", "log_line"
    )
    pairs = store_result(pairs, f"{out.rstrip('/')}_table")
    pairs.select(F.concat(F.col("user_line"), F.lit("\t"), F.col("log_line")).alias("value")).write.mode(
        "errorifexists"
    ).text(out)
    write_quarantine(bad_users, f"{quarantine}/users")
    write_quarantine(bad_logs, f"{quarantine}/activity")
    return pairs


def bloom_join_superset(spark: SparkSession, tables_dir: str, fpp: float = 0.01) -> DataFrame:
    """Bloom-pruned join of users with activity that does not re-check the state.

    Every user and activity record whose name passes the member filter is joined, so the
    result holds every CA pair plus, at rate about ``fpp``, pairs of names that pass by chance
    and other-state users sharing a member's name.
    """
    bloom = sized_member_filter(spark, tables_dir, fpp)
    users = parse_user_lines(user_lines(spark, tables_dir), keep=["name", "state", "line"])[0]
    logs = parse_activity_lines(activity_lines(spark, tables_dir), keep=["name", "line"])[0]
    users = users.withColumnRenamed("line", "user_line")
    logs = logs.withColumnRenamed("line", "log_line")
    return bloom_join(users, logs, "name", bloom, exact=False).select("name", "user_line", "log_line")


def bloom_probe_activity(spark: SparkSession, tables_dir: str, fpp: float = 0.01) -> DataFrame:
    """Valid activity records whose name may be a CA user's, by a filter sized for ``fpp``."""
    bloom = sized_member_filter(spark, tables_dir, fpp)
    logs = parse_activity_lines(activity_lines(spark, tables_dir), keep=["name", "event", "ip_address"])[0]
    return bloom_probe(logs, "name", bloom)
