"""Suggest link targets for orphan notes, so that useful orphans are not archived.

A logistic regression scores note pairs by word overlap, location and the target's inbound links.
Each orphan gets the highest-scoring notes in the whole vault. Notes with identical features share a
fingerprint (the ``kind`` column) and are compared only once.

The model is fitted on a bounded sample of *training notes*, whose links are withheld from the
features and used as labels. A training note's candidates are the most-linked notes from its
directory, its folder and the whole vault, plus all notes that share one of the MinHash buckets of
its words.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    exp,
    explode,
    expr,
    lit,
    log,
    map_from_entries,
    md5,
    min_by,
    pmod,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from vaultloom.functions import paths
from vaultloom.learning.link_pairs import (
    FEATURES,
    SCOPES,
    build_query_tiles,
    features,
    meetings,
    build_candidate_tiles,
    tile_count,
)
from vaultloom.learning.link_search import best_offers
from vaultloom.learning.link_tiles import GroupedTile, count_features
from vaultloom.learning.vocabulary import (
    extract_content_words,
    word_frequencies,
    word_occurrences,
)
from vaultloom.operators.corpus import parse_notes
from vaultloom.operators.keyed import (
    apply_to_keys,
    join_skewed,
    keep_first_per_key,
    repartition_if_small,
    top_per_key,
)
from vaultloom.operators.links import distinct_links, orphan_notes, without_index
from vaultloom.rules import DEFAULT_RULES, Rules
from vaultloom.sources.scratch import Materializer, materialize, temporary_tables

MAX_TRAINING_NOTES = 20_000

_WORD_BUCKETS = 4


def _scope_keys(path: str, rules: Rules) -> Column:
    """Return a hash key for each scope that contains a path, from broadest to narrowest."""
    locations = lit(""), paths.top_folder(path, rules.vault_root), paths.directory(path)
    return array(
        *(xxhash64(lit(scope), location) for scope, location in zip(SCOPES, locations))
    )


def _build_word_features(uses: DataFrame) -> DataFrame:
    """Compute each note's total word ``weight``, shared ``terms`` and MinHash ``buckets``.

    Each bucket samples one word, weighted by rarity, using the same hash for all notes. Words
    unique to one note cannot produce a match and are not sampled. A term is a word's hash with
    its rarity in the lowest 12 bits.
    """
    word_hashes = {f"ticket{n}": xxhash64("word", lit(n)) for n in range(_WORD_BUCKETS)}

    def compute_sampling_key(word_hash: Column) -> Column:
        sampling_key = -log(
            (shiftrightunsigned(word_hash, 11) + 1) / 2.0**53
        ) / F.pow("rarity", 2)
        return when(col("rows") > 1, sampling_key)

    with_sampling_keys = uses.withColumns(
        {
            name: compute_sampling_key(word_hash)
            for name, word_hash in word_hashes.items()
        }
    )
    buckets = array(
        *(min_by(word_hash, name) for name, word_hash in word_hashes.items())
    )
    term = expr("if(rows > 1, shiftleft(xxhash64(word), 12) | rarity, NULL)")
    # This aggregation sorts its input. Paths share a prefix, so leading with a hash is much faster.
    per_note = with_sampling_keys.groupBy(
        xxhash64("path").alias("path_hash"), "path"
    ).agg(
        sort_array(collect_list(term)).alias("terms"),
        expr("sum(rarity * rarity) AS weight"),
        array_compact(buckets).alias("buckets"),
    )
    return per_note.drop("path_hash")


def _fingerprint(*columns: str) -> Column:
    return unhex(md5(to_json(struct(*columns))))


def _build_profiles(
    notes: DataFrame, word_features: DataFrame, rules: Rules
) -> DataFrame:
    """Combine each note's word features, ``scopes`` and candidate blocking keys (``groups``)."""
    return (
        notes.select("path", "fname", _scope_keys("path", rules).alias("scopes"))
        .join(word_features, "path", "left")
        .withColumns({name: coalesce(name, array()) for name in ("terms", "buckets")})
        .withColumn("groups", concat("scopes", "buckets"))
        .withColumn("kind", _fingerprint("scopes", "terms", "weight"))
    )


def _with_scope_link_counts(
    targets: DataFrame, links: DataFrame, is_withheld: Column, rules: Rules
) -> DataFrame:
    """Add each target's inbound link counts per scope as ``habits``.

    ``total`` counts all links, and ``shown`` excludes the withheld ones.
    """
    link_counts = (
        links.select(
            explode(_scope_keys("path", rules)).alias("group"), "path", "target"
        )
        .groupBy("group", "target")
        .agg(F.count("*").alias("total"), count_if(~is_withheld).alias("shown"))
        .groupBy(col("target").alias("path"))
        .agg(expr("sort_array(collect_list((group, total, shown))) AS habits"))
    )
    return targets.drop("groups").join(link_counts, "path", "left")


def _build_candidates(
    targets: DataFrame, count_field: str, count: int, keep: Materializer
) -> DataFrame:
    """Add each target's per-scope link counts (``links``) and blocking keys (``groups``)."""
    links_expr = f"transform(filter(habits, h -> h.{count_field} > 0), h -> (h.group, h.{count_field} AS links))"
    with_links = targets.withColumn(
        "links",
        expr(f"if(exists(habits, h -> h.{count_field} > 0), {links_expr}, NULL)"),
    )
    link_counts = with_links.selectExpr(
        "path", "inline(coalesce(links, array((scopes[0] AS group, 0L AS links))))"
    )
    most_linked_first = [desc("links"), xxhash64("group", "path")]
    # Retain extra targets per scope, because one may have the query note's own name.
    popular_targets = keep(
        top_per_key(link_counts, ["group"], most_linked_first, 3 * count)
        .groupBy("path")
        .agg(expr("sort_array(collect_list(group)) AS favoured"))
    )

    def add_scope_groups(df: DataFrame) -> DataFrame:
        groups = concat(coalesce("favoured", array()), "groups")
        return (
            df.join(popular_targets, "path", "left")
            .withColumn("groups", groups)
            .drop("favoured")
        )

    candidates = with_links.drop("habits").withColumnRenamed("buckets", "groups")
    return (
        apply_to_keys(
            candidates, "path", popular_targets.select("path"), add_scope_groups
        )
        .withColumn("kind", _fingerprint("kind", "groups", "links"))
        .withColumn("links", map_from_entries("links"))
    )


def _deduplicate_profiles(notes: DataFrame) -> DataFrame:
    """Deduplicate notes by ``kind``, recording each group's size in ``copies``."""
    copies = notes.groupBy("kind").agg(F.count("*").alias("copies"))
    return keep_first_per_key(notes, ["kind"], ["path"]).join(copies, "kind")


def _build_training_examples(
    profiles: DataFrame,
    candidates: DataFrame,
    training_links: DataFrame,
    keep: Materializer,
) -> DataFrame:
    """Return the ``count`` of training pairs for each ``label`` and feature vector.

    All pairs are first counted as negatives, using deduplicated profiles. Count adjustments then
    remove self-matches and relabel the linked pairs as positives.
    """
    training_notes = profiles.join(training_links, "path", "left_semi")
    unique_queries, unique_candidates = (
        keep(_deduplicate_profiles(notes).drop("kind", "buckets"))
        for notes in (training_notes, candidates)
    )
    pair_counts = meetings(
        keep(build_query_tiles(unique_queries, GroupedTile, "groups", "copies")),
        keep(
            build_candidate_tiles(
                unique_candidates,
                tile_count(unique_candidates),
                GroupedTile,
                "groups",
                "copies",
            )
        ),
        count_features,
        ", ".join(["count long", *(f"{feature} double" for feature in FEATURES)]),
    ).withColumn("label", lit(0))
    positive_pairs = training_links.select(
        "path", paths.note_name("target").alias("fname")
    )
    adjustments = training_notes.selectExpr(
        "path", "fname", "0 AS label", "-1 AS count"
    ).union(
        positive_pairs.filter(paths.note_name("path") != col("fname")).selectExpr(
            "*", "inline(array((0, -1), (1, 1)))"
        )
    )
    adjustments = join_skewed(
        adjustments, training_notes.selectExpr("path", "struct(*) AS asker"), "path"
    )
    adjustments = join_skewed(
        adjustments, candidates.selectExpr("fname", "struct(*) AS offer"), "fname"
    )
    applicable_adjustments = adjustments.filter(
        "arrays_overlap(asker.groups, offer.groups)"
    )
    # Features are rounded, so aggregating identical examples leaves few rows to fit.
    return (
        pair_counts.unionByName(features(applicable_adjustments, "label", "count"))
        .groupBy("label", *FEATURES)
        .agg(F.sum("count").alias("count"))
        .filter("count > 0")
    )


def _learn_score(examples: DataFrame) -> Column:
    """Fit a logistic regression with non-negative weights and return the link probability column.

    Fall back to equal weights if either class has too few examples.
    """
    label_counts = dict(examples.groupBy("label").sum("count").collect())
    intercept, weights = 0.0, [1.0] * len(FEATURES)
    if min(label_counts.get(0, 0), label_counts.get(1, 0)) > len(FEATURES):
        lower_bounds = Matrices.dense(1, len(FEATURES), [0.0] * len(FEATURES))
        regression = LogisticRegression(
            weightCol="count",
            regParam=0.001,
            tol=1e-4,
            lowerBoundsOnCoefficients=lower_bounds,
        )
        assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
        model = regression.fit(assembler.transform(examples))
        intercept = model.intercept
        weights = model.coefficients
    log_odds = lit(round(intercept, 3))
    for feature, weight in zip(FEATURES, weights):
        log_odds += col(feature) * round(float(weight), 3)
    return 1 / (1 + exp(-log_odds))


def _extract_note_words_and_links(files: DataFrame) -> DataFrame:
    parsed = parse_notes(
        repartition_if_small(files), extract_content_words().alias("words")
    )
    return parsed.select("path", "fname", "links", "words")


def _suggest_links(
    notes: DataFrame,
    queries: DataFrame,
    count: int,
    rules: Rules,
    max_training_notes: int,
    keep: Materializer,
) -> DataFrame:
    """Train on the links in ``notes`` and suggest links for the notes in ``queries``."""
    num_notes = notes.count()
    occurrences = word_occurrences(
        notes, keep(word_frequencies(notes, num_notes)), "path"
    )
    profiles = keep(_build_profiles(notes, _build_word_features(occurrences), rules))
    # Links reference notes by name, so deduplicate targets by name.
    targets = keep_first_per_key(without_index(profiles, rules), ["fname"], ["path"])
    links_by_name = distinct_links(without_index(notes, rules)).withColumnRenamed(
        "target", "fname"
    )
    links = join_skewed(
        links_by_name, targets.selectExpr("fname", "path AS target"), "fname"
    )
    links = keep(links.filter("path != target").select("path", "target"))

    is_training_note = (
        pmod(xxhash64("path"), lit(max(4, num_notes // max_training_notes))) == 0
    )
    # Exclude training links from the features to avoid label leakage. Inference uses all links.
    targets_with_counts = keep(
        _with_scope_link_counts(targets, links, is_training_note, rules)
    )
    training_candidates = keep(
        _build_candidates(targets_with_counts, "shown", count, keep)
    )
    score = _learn_score(
        keep(
            _build_training_examples(
                profiles, training_candidates, links.filter(is_training_note), keep
            )
        )
    )

    query_profiles = keep(profiles.join(queries, "path", "left_semi"))
    candidates = _build_candidates(targets_with_counts, "total", count, keep).drop(
        "groups"
    )
    return best_offers(query_profiles, candidates, score, count, keep).select(
        "path",
        "position",
        paths.note_name("target").alias("suggested_name"),
        col("target").alias("suggested_path"),
        "score",
    )


def suggest_links_for_orphans(
    files: DataFrame,
    count: int = 3,
    rules: Rules = DEFAULT_RULES,
    also_linked: DataFrame | None = None,
    max_training_notes: int = MAX_TRAINING_NOTES,
) -> DataFrame:
    """Suggest ``count`` link targets for each orphan, with the best match at ``position`` 1.

    Fewer are returned only if the vault has too few other note names. Ties are broken by path.
    Training samples a quarter of the notes, capped at roughly ``max_training_notes``.
    ``also_linked`` lists names linked from elsewhere.
    """
    with temporary_tables(files.sparkSession) as keep:
        notes = keep(_extract_note_words_and_links(files))
        orphans = orphan_notes(notes, also_linked)
        return materialize(
            _suggest_links(notes, orphans, count, rules, max_training_notes, keep)
        )


def backtest_link_suggestions(
    files: DataFrame,
    count: int = 3,
    rules: Rules = DEFAULT_RULES,
    folds: int = 7,
    max_training_notes: int = MAX_TRAINING_NOTES,
) -> DataFrame:
    """Evaluate suggestions against a vault's held-out links, to check their quality before use.

    One in ``folds`` of the notes that have links is held out: its links are hidden from the model
    and from all counts. Returns suggestions for those notes in the schema of
    :func:`suggest_links_for_orphans`, plus ``was_linked``, which marks matches with held-out links.
    """
    fold = pmod(xxhash64("path", lit("held out")), lit(folds))
    is_held_out = (fold == 0) & (size("links") > 0)
    with temporary_tables(files.sparkSession) as keep:
        notes = keep(_extract_note_words_and_links(files))
        test_notes = without_index(notes.filter(is_held_out), rules)
        masked_notes = notes.withColumn(
            "links", when(is_held_out, array()).otherwise(col("links"))
        )
        suggestions = _suggest_links(
            masked_notes, test_notes, count, rules, max_training_notes, keep
        )
        held_out_links = distinct_links(test_notes).selectExpr(
            "path", "target AS suggested_name", "true AS was_linked"
        )
        labeled = suggestions.join(
            held_out_links, ["path", "suggested_name"], "left"
        ).fillna(False)
        return materialize(labeled.select(*suggestions.columns, "was_linked"))
