"""Link graph queries: degrees, broken links, components, PageRank, reachability, communities."""

from pyspark.sql import DataFrame, SparkSession

from vaultloom.graph import cocitation, communities, components, rank, reach
from vaultloom.operators import links
from vaultloom.operators.corpus import parse_notes
from vaultloom.plans.index import Index, parse_run_notes, with_index
from vaultloom.plans.running import Run
from vaultloom.queries import load_notes, start
from vaultloom.reports import vault
from vaultloom.schemas import ACTIVE_TASKS, ARCHIVE_LOG
from vaultloom.sources.scratch import materialize


def _get_index_links(run: Run) -> DataFrame | None:
    index = Index.of(run)
    return index and index.single_links()


def link_degrees(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return the out-degree and in-degree of each note."""
    run = start(spark, data_dir, **settings)
    files = materialize(parse_run_notes(run).select("path", "fname", "links"))
    return links.link_degrees(files, _get_index_links(run))


def distinct_links(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return the distinct (note, link target) pairs."""
    run = start(spark, data_dir, **settings)
    return links.distinct_links(
        with_index(run, parse_run_notes(run), Index.single_links), "fname"
    )


def out_degree(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Count the distinct link targets of each note."""
    run = start(spark, data_dir, **settings)
    return links.out_degree(parse_run_notes(run), _get_index_links(run))


def in_degree(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Count the notes that link to each target name."""
    run = start(spark, data_dir, **settings)
    return links.in_degree(with_index(run, parse_run_notes(run), Index.single_links))


def broken_links(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return unresolved link targets, with a suggested note where one exists."""
    run = start(spark, data_dir, **settings)
    return vault.broken_links(load_notes(run), run.read(ARCHIVE_LOG), run.rules)


def approx_top_link_targets(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Return the most frequent link targets (heavy hitters) with approximate counts."""
    run = start(spark, data_dir, **settings)
    notes = with_index(
        run, parse_run_notes(run).select("links"), lambda i: parse_notes(i.line_files())
    )
    return vault.approx_top_link_targets(notes)


def related_notes(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return the five most frequently co-cited notes for each note name."""
    run = start(spark, data_dir, **settings)
    return cocitation.related_notes(load_notes(run), rules=run.rules)


def note_components(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return the connected components of the link graph."""
    run = start(spark, data_dir, **settings)
    return components.note_components(load_notes(run), run.rules)


def stale_islands(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return multi-note components in which every note is idle past the retention period."""
    run = start(spark, data_dir, **settings)
    return components.stale_islands(load_notes(run), run.as_of, run.rules)


def note_rank(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Compute the PageRank of each note."""
    run = start(spark, data_dir, **settings)
    return rank.note_rank(load_notes(run), run.rules)


def hops_from_active_work(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return each note's shortest-path distance, in hops, from the notes of open tasks."""
    run = start(spark, data_dir, **settings)
    return reach.hops_from_active_work(
        load_notes(run), run.read(ACTIVE_TASKS), run.rules
    )


def note_communities(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Detect communities of densely linked notes to suggest a folder structure."""
    run = start(spark, data_dir, **settings)
    return communities.note_communities(load_notes(run), run.rules)
