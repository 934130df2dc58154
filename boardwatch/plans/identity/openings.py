"""Link job keys that refer to the same opening after a move or a repost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwatch.functions.text import fold_label
from boardwatch.operators.as_of import as_of_join
from boardwatch.operators.chains import follow_chains
from boardwatch.operators.components import connected_components
from boardwatch.operators.dedupe import last_rows
from boardwatch.operators.diff import diff_history
from boardwatch.operators.joins import salted_join
from boardwatch.plans.board import KEY, Board
from boardwatch.sources.tables import read_table
from boardwatch.sources.workspace import configured, save, save_and_count

# Jobs that match on these columns are treated as the same position.
REPOST_MATCH_KEYS = ("company", "location", "title")
REPOST_WINDOW_DAYS = 14


def resolve_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each redirected URL to its final target, using the latest redirect per URL.

    `status` is "resolved", "dead_end" if a redirect has no target, or "loop".
    """
    redirects = read_table(spark, data_dir, "url_redirects")
    latest = last_rows(redirects, ["from_url"], ["seen_at", "redirect_id"])
    chains = follow_chains(latest.selectExpr("from_url AS node", "to_url AS target"))
    status = "IF(loop IS NULL, IF(reached IS NULL, 'dead_end', 'resolved'), 'loop')"
    return chains.withColumn("status", F.expr(status)).selectExpr(
        "node AS from_url",
        "status",
        "IF(status = 'resolved', reached, NULL) AS final_url",
        "CAST(IF(status = 'resolved', hops, NULL) AS INT) AS hops",
    )


def moved_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find removed jobs whose URL redirects to a job added on the same day.

    The search follows all historical redirects and stops at the nearest such job, breaking ties by
    smallest key. Later changes to either URL therefore cannot undo a move.
    """
    board = Board(spark, data_dir)
    changes = diff_history(board.daily_jobs(), board.capture_days, KEY)
    changes = save(changes.select("snapshot_date", *KEY, "change_type"))
    added = changes.where("change_type = 'added'").groupBy(
        F.col("job_key").alias("url")
    )
    added_dates = save(added.agg(F.collect_set("snapshot_date").alias("added_on")))
    edges = save(_collapse_redirect_chains(board.table("url_redirects"), added_dates))
    path_keys = ["snapshot_date", "old_key", "url"]
    frontier = visited = changes.where("change_type = 'removed'").selectExpr(
        "snapshot_date",
        "job_key AS old_key",
        "job_key AS url",
        "false AS arrived",
        "0L AS hops",
    )
    pending = True
    while pending:
        expanded = salted_join(
            frontier.where("NOT arrived"), edges, ["url"], spread_by="old_key"
        )
        reached = expanded.selectExpr(
            "snapshot_date",
            "old_key",
            "to_url AS url",
            "array_contains(added_on, snapshot_date) IS TRUE AS arrived",
            "hops + link_hops AS hops",
        )
        improved_paths = (
            reached.unionByName(visited.withColumnRenamed("hops", "known"), True)
            .groupBy(*path_keys, "arrived")
            .agg(F.min("hops").alias("hops"), F.min("known").alias("known"))
            .where("known IS NULL OR hops < known")
        )
        frontier, pending = save_and_count(
            improved_paths.drop("known"), ~F.col("arrived")
        )
        visited = visited.union(frontier)
    moves = visited.where("arrived").groupBy("snapshot_date", "old_key")
    nearest_key = F.expr("min_by(url, (hops, url)) AS new_key")
    return moves.agg(nearest_key, F.min("hops").cast("int").alias("hops"))


def _collapse_redirect_chains(
    redirects: DataFrame, added_dates: DataFrame
) -> DataFrame:
    """Return redirect edges with the dates on which each target job was added.

    Chains of non-job URLs with a single target each, such as short links, collapse into one edge
    of length `link_hops`. Traversal then needs one iteration per job visited rather than per hop.
    """
    direct_edges = save(
        redirects.selectExpr("from_url AS url", "to_url").dropna().distinct()
    )
    passthrough_urls = (
        direct_edges.groupBy("url")
        .agg(F.min("to_url").alias("target"), F.count("*").alias("targets"))
        .where("targets = 1")
        .join(added_dates, "url", "left_anti")
    )
    chains = follow_chains(passthrough_urls.selectExpr("url AS node", "target"))
    chain_lookup = chains.withColumnRenamed("node", "to_url")
    collapsed = salted_join(
        direct_edges, chain_lookup, ["to_url"], spread_by="url", how="left"
    )
    edges = collapsed.where("loop IS NULL").selectExpr(
        "url",
        "coalesce(reached, to_url) AS to_url",
        "1 + coalesce(hops, 0) AS link_hops",
    )
    return salted_join(
        save(edges), added_dates.toDF("to_url", "added_on"), ["to_url"], "url", "left"
    )


def detect_reposts(
    spark: SparkSession, data_dir: str, within_days: int = REPOST_WINDOW_DAYS
) -> DataFrame:
    """Find new jobs that repost a position last seen at most `within_days` days earlier."""
    jobs = _load_first_seen_jobs(Board(spark, data_dir))
    return _find_predecessors(jobs, within_days).selectExpr(
        "item AS job_key",
        "match AS earlier_key",
        "datediff(day, match_day) AS gap_days",
    )


def group_keys_into_openings(
    spark: SparkSession, data_dir: str, within_days: int = REPOST_WINDOW_DAYS
) -> DataFrame:
    """Group keys linked by reposts or redirects into openings, each with its first-seen date."""
    board = Board(spark, data_dir)
    jobs = _load_first_seen_jobs(board)
    # Disable auto-broadcast: stored keys compress so well that Spark would broadcast millions.
    with configured(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        redirect_edges = _build_redirect_edges(jobs, board.table("url_redirects"))
        components = connected_components(
            _build_repost_edges(jobs, within_days).unionByName(redirect_edges)
        )
        job_components = save(
            jobs.join(components, F.expr("job_key = node"), "left").selectExpr(
                "job_key", "first_date", "coalesce(component, job_key) AS component"
            )
        )
    openings = job_components.groupBy("component").agg(
        F.min("job_key").alias("opening_key"),
        F.count("*").alias("key_count"),
        F.min("first_date").alias("opened_on"),
    )
    job_openings = salted_join(
        job_components, openings, ["component"], spread_by="job_key"
    )
    return job_openings.drop("first_date", "component")


def _load_first_seen_jobs(board: Board) -> DataFrame:
    return save(
        board.jobs_as_first_seen(*REPOST_MATCH_KEYS).withColumn(
            "title", fold_label("title")
        )
    )


def _select_match_candidates(jobs: DataFrame, date_col: str) -> DataFrame:
    candidates = jobs.where("company IS NOT NULL AND title <> ''")
    return candidates.selectExpr(
        *REPOST_MATCH_KEYS, "job_key AS item", f"{date_col} AS day"
    )


def _find_predecessors(jobs: DataFrame, within_days: int) -> DataFrame:
    opened = _select_match_candidates(jobs, "first_date")
    closed = _select_match_candidates(jobs, "last_date")
    return as_of_join(opened, closed, REPOST_MATCH_KEYS, (-within_days, -1))


def _build_redirect_edges(jobs: DataFrame, redirects: DataFrame) -> DataFrame:
    """Return an edge for each direct redirect from one job to another."""
    edges = redirects.selectExpr("from_url AS a", "to_url AS b").distinct()
    edges_from_jobs = save(
        edges.join(jobs.selectExpr("job_key AS a"), "a", "left_semi")
    )
    # The join key is skewed: many redirects share a target, such as the "job expired" page.
    return save(
        salted_join(
            edges_from_jobs, jobs.selectExpr("job_key AS b"), ["b"], "a", "left_semi"
        )
    )


def _build_repost_edges(jobs: DataFrame, within_days: int) -> DataFrame:
    """Build at most two edges per job, giving the same connected components as all repost pairs.

    Each job is linked to its latest predecessor and its latest successor. If B reposts A without
    such an edge, then B's latest predecessor and A's latest successor form another, later repost
    pair. By induction, this ends at a pair that is directly linked.
    """
    opened = _select_match_candidates(jobs, "first_date")
    closed = _select_match_candidates(jobs, "last_date")
    successors = as_of_join(closed, opened, REPOST_MATCH_KEYS, (1, within_days))
    # Materialize separately; otherwise each task of the union would hold data from both joins.
    backward_edges, forward_edges = (
        save(matches.selectExpr("item AS a", "match AS b"))
        for matches in (_find_predecessors(jobs, within_days), successors)
    )
    return backward_edges.union(forward_edges)
