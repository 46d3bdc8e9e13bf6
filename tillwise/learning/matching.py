"""Record linkage of legacy rows to shop accounts when the email is missing or unmatched.

Rows whose email matches an account provide labelled examples of how one person's name, city and
signup date differ between the two systems. A logistic model is trained on them, without using
the email as a feature, and then scores the remaining rows.

Accounts with the same name, city and signup date are deduplicated into one *person*, identified
by the lowest id. A row is compared with the persons who share a blocking key (``clue``) with it,
such as name and city, and the number of persons in the block (``namesakes``) is a model feature.
Persons with the same name form a name group (``kind``), split by whether their city is known. In
each group, the nearest signups before and after the row's date are candidates, as is one without
a date. Persons in the row's city also have their own blocking key, so no better match is missed.
A row therefore has at most four candidates per name group, however common its name is.

Blocking keys and pairs far outnumber the input records, so records are shuffled before they are
exploded. Each gets a partition key (``route``) for its signup date, which co-locates all blocking
keys that include a date, and one per word bigram in its name, which co-locates the others. Pairs
are compared within the partition. A row's same-day pairs with identical features are aggregated
into one weighted example within the task.
"""

from __future__ import annotations

import math
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.customers.identity import normalise_accounts, normalise_legacy_rows
from tillwise.functions.money import zero_if_null, safe_divide, total
from tillwise.learning.logistic import LogisticModel
from tillwise.operators.as_of import as_of_join
from tillwise.operators.fuzzy import within_one_edit
from tillwise.operators.joins import lookup_join
from tillwise.operators.ranking import top_k
from tillwise.session import concurrently
from tillwise.sources.scratch import materialize
from tillwise.sources.store import Store
from tillwise.sources.tables import Sources

PERSON_COLUMNS = ["name", "city", "signup_date"]
# Target number of records per blocking task. Hot partition keys, with more than CROWD records,
# are processed with joins instead to avoid skew.
PEOPLE_PER_TASK = 100_000
CROWD = 250_000
# Longer names are not copied to every blocking key; they are joined back onto the candidate pairs.
MAX_NAME_LENGTH = 100
# Names with a greater edit distance than this are treated as different.
MAX_EDITS = 4
# Emails that hash above this threshold (25%) are held out for testing.
HOLDOUT_HASH_THRESHOLD = 2**62
# One in this many persons is hidden from the training and test rows to simulate rows with no match.
HIDDEN_ACCOUNT_MODULUS = 8


def _tokenize_name(name: Column | str) -> Column:
    return F.regexp_extract_all(name, F.lit(r"[\p{L}\p{M}']++"), 0)


def _is_hidden_account() -> Column:
    return F.pmod(F.xxhash64("customer_id"), F.lit(HIDDEN_ACCOUNT_MODULUS)) == 0


def _account_columns() -> list[Column]:
    return [
        F.col("customer_id"),
        *[F.col(field).alias(f"account_{field}") for field in PERSON_COLUMNS],
    ]


def _nullify_long_names(people: DataFrame) -> DataFrame:
    return people.withColumn(
        "name", F.when(F.length("name") <= MAX_NAME_LENGTH, F.col("name"))
    )


def _union_match_records(rows: DataFrame, persons: DataFrame) -> DataFrame:
    """Union legacy rows, once per name ``spelling``, with persons tagged by name group."""
    name_variants = within_one_edit(rows, persons, "name").where(F.col("edits") > 0)
    name_variants = materialize(
        name_variants.selectExpr("name", "near_text AS spelling"), "names"
    )
    variant_rows = materialize(
        _nullify_long_names(lookup_join(rows, name_variants, "name", ["row_id"])),
        "rows",
    )
    persons = persons.withColumn("kind", F.xxhash64("name", F.isnull("city")))
    records = rows.unionByName(persons, allowMissingColumns=True)
    records = _nullify_long_names(records.withColumn("spelling", F.col("name")))
    return records.unionByName(variant_rows, allowMissingColumns=True).dropna(
        subset="spelling"
    )


def _with_blocking_terms(people: DataFrame, dated: bool) -> DataFrame:
    """Return each record once per partition key (``route``), with its hashed blocking ``terms``.

    A term is a full name or a word bigram. If ``dated`` is true, single words are included too.
    """
    words = F.col("words")
    passthrough_cols = people.drop("spelling").columns

    def hash_unordered_bigram(word: Column, index: Column) -> Column:
        next_word = words[(index + 1) % F.size(words)]
        return F.xxhash64(
            F.concat_ws(" ", F.least(word, next_word), F.greatest(word, next_word))
        )

    people = (
        people.withColumn("words", _tokenize_name("spelling"))
        .withColumn(
            "couples", F.array_distinct(F.transform(words, hash_unordered_bigram))
        )
        .withColumn("whole", F.xxhash64(F.concat(F.lit("="), "spelling")))
    )
    if dated:
        unigrams = F.array_distinct(F.transform(words, lambda word: F.xxhash64(word)))
        people = people.dropna(subset="signup_date")
        partition_key = F.unix_date("signup_date")
        terms = F.concat("couples", F.array("whole"), unigrams)
    else:
        people = people.select(
            "*", F.posexplode_outer("couples").alias("place", "couple")
        )
        partition_key = F.coalesce("couple", "whole")
        with_full_name = F.array(partition_key, "whole")
        terms = F.when(F.col("place") == 0, with_full_name).otherwise(
            F.array(partition_key)
        )
    return people.select(
        *passthrough_cols, partition_key.alias("route"), terms.alias("terms")
    )


def _explode_blocking_keys(records: DataFrame, dated: bool) -> DataFrame:
    """Return each record once per blocking key (``clue``): every term, with and without the city.

    Together, the keys tolerate a changed city, date or name, and extra text around the name.
    A person gets each key for the 'link' rows and, unless hidden, again for the labelled rows.
    """
    both_flags = F.lit([True, False])
    by_city = F.col("by_city")
    city_flags = F.when(F.isnull("city"), F.lit([False])).otherwise(both_flags)
    visibility_flags = F.when(F.isnull("kind"), F.array(F.col("role") == "link"))
    visibility_flags = visibility_flags.when(
        _is_hidden_account(), F.lit([True])
    ).otherwise(both_flags)
    key_parts = [
        by_city,
        F.when(by_city, F.col("city")),
        *(["signup_date"] if dated else []),
    ]
    return (
        records.withColumn("term", F.explode("terms"))
        .withColumn("by_city", F.explode(city_flags))
        .withColumn("sees_all", F.explode(visibility_flags))
        .withColumn("clue", F.xxhash64("term", "sees_all", *key_parts))
    )


def _find_candidates_by_date(blocks: DataFrame) -> DataFrame:
    """Pair each legacy row with the lowest-id ``account`` of each name group in its blocks."""
    block_window = Window.partitionBy("clue", "task")
    previous_group = F.lag("kind").over(
        block_window.orderBy("kind", F.asc_nulls_last("customer_id"))
    )
    first_accounts = F.collect_list(
        F.when(F.col("leads"), F.struct(*_account_columns()))
    )
    return (
        blocks.withColumn("leads", ~F.col("kind").eqNullSafe(previous_group))
        .withColumns(
            {
                "namesakes": F.count("kind").over(block_window),
                "leaders": first_accounts.over(block_window),
            }
        )
        .where(F.isnull("kind"))
        .withColumn("account", F.explode("leaders"))
    )


def _find_candidates_by_name(blocks: DataFrame) -> DataFrame:
    """Pair each legacy row with the four candidates (``account``) per name group in its blocks."""
    block_window = Window.partitionBy("clue", "task")
    signup_day = F.unix_date("signup_date")
    block_stats = {
        "namesakes": F.count("kind"),
        "rows": F.count("role"),
        "kinds": F.collect_set("kind"),
    }
    name_groups = F.when(F.isnull("kind"), F.col("kinds")).otherwise(F.array("kind"))
    group_records = (
        blocks.withColumns(
            {name: expr.over(block_window) for name, expr in block_stats.items()}
        )
        .where(F.col("rows") > 0)
        .withColumn("kind", F.explode(name_groups))
    )

    def min_account_by(rank: Column) -> Column:
        entry = F.struct(
            rank.alias("rank"), F.struct(*_account_columns()).alias("account")
        )
        return F.min(F.when(F.isnotnull("customer_id") & rank.isNotNull(), entry))

    group_window = Window.partitionBy("clue", "kind", "task")
    asc_window = group_window.orderBy(F.asc_nulls_first("signup_date"))
    desc_window = group_window.orderBy(F.desc_nulls_first("signup_date"))
    full_window = asc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    candidates = F.array(
        min_account_by(-signup_day).over(asc_window),
        min_account_by(signup_day).over(desc_window),
        min_account_by(F.when(signup_day.isNotNull(), 0)).over(full_window),
        min_account_by(F.when(signup_day.isNull(), 0)).over(full_window),
    )
    return (
        group_records.withColumn("candidates", candidates)
        .where(F.isnotnull("role"))
        .withColumn("account", F.explode("candidates.account"))
    )


def _find_nearest_signups(
    row_group_pairs: DataFrame, group_members: DataFrame
) -> DataFrame:
    """For each row and name group, find the nearest signups before and after the row's date."""

    def explode_directions(
        dated: DataFrame, *passthrough_cols: Column | str
    ) -> DataFrame:
        # Negating the timestamps lets a backward as-of join search forward too.
        time = F.timestamp_seconds(F.unix_date("signup_date") * F.col("way")).alias(
            "time"
        )
        exploded = dated.dropna(subset="signup_date").withColumn(
            "way", F.explode(F.lit([1, -1]))
        )
        return exploded.select(
            F.xxhash64("kind", "way").alias("kind"), time, *passthrough_cols
        )

    # The as-of join breaks ties by the greatest value, so invert the ids to select the lowest.
    signups = explode_directions(
        group_members, F.bitwise_not("customer_id").alias("inverse")
    )
    probes = explode_directions(row_group_pairs, "row_id", "namesakes")
    nearest = as_of_join(probes, signups, "kind", "time", ["row_id"])
    customer_id = F.bitwise_not("event.inverse").alias("customer_id")
    return nearest.select("row_id", customer_id, "namesakes")


def _find_candidates_by_join(blocks: DataFrame) -> DataFrame:
    """Find candidates (row_id, customer_id, namesakes) with joins, for blocks of any size."""
    blocks = blocks.select("clue", "kind", "row_id", "customer_id", "signup_date")
    blocks = materialize(blocks, "clues")
    row_keys = blocks.where(F.isnull("kind")).select("row_id", "signup_date", "clue")
    person_keys = blocks.dropna(subset="kind").withColumn(
        "kind", F.xxhash64("clue", "kind")
    )
    customer_id = F.col("customer_id")
    signup_date = F.col("signup_date")
    name_groups = person_keys.groupBy("clue", "kind").agg(
        F.count("*").alias("persons"),
        F.min(F.when(signup_date.isNotNull(), customer_id)).alias("dated"),
        F.min(F.when(signup_date.isNull(), customer_id)).alias("undated"),
        (F.min(signup_date) < F.max(signup_date)).alias("dates_differ"),
    )
    name_groups = materialize(name_groups, "kinds")
    block_sizes = name_groups.groupBy("clue").agg(F.sum("persons").alias("namesakes"))
    keys_with_sizes = lookup_join(row_keys, block_sizes, "clue", ["row_id"])
    row_group_pairs = materialize(
        lookup_join(keys_with_sizes, name_groups, "clue", ["row_id"], census=row_keys),
        "met",
    )

    # The lowest id represents persons who share a date or have none, and all persons if the row
    # itself has no date.
    lowest_ids = F.explode(F.array_compact(F.array("dated", "undated"))).alias(
        "customer_id"
    )
    multi_date_groups = name_groups.where("dates_differ").select("kind")
    group_members = lookup_join(
        person_keys, multi_date_groups, "kind", ["customer_id"], "left_semi"
    )
    return (
        row_group_pairs.select("row_id", lowest_ids, "namesakes")
        .union(
            _find_nearest_signups(row_group_pairs.where("dates_differ"), group_members)
        )
        .groupBy("row_id", "customer_id")
        .agg(F.min("namesakes").alias("namesakes"))
        .dropna()
    )


def _join_pair_details(
    pairs: DataFrame, rows: DataFrame, persons: DataFrame
) -> DataFrame:
    account_details = persons.select(*_account_columns())
    return lookup_join(pairs, account_details, "customer_id", ["row_id"]).join(
        rows, "row_id"
    )


class _BlockingResult(NamedTuple):
    """Candidate pairs found within ``tasks`` partitions (``local``) or by hot-key joins (``crowded``)."""

    local: DataFrame
    crowded: list[DataFrame]
    tasks: int


def _run_blocking_pass(
    people: DataFrame, rows: DataFrame, persons: DataFrame, dated: bool
) -> _BlockingResult:
    """Find same-day candidates if ``dated``, otherwise all the others. May return duplicates."""
    records = _with_blocking_terms(people, dated)
    key_count = F.col("count")
    hot_keys = F.collect_list(F.when(key_count > CROWD, F.col("route")))
    num_records, hot_keys = (
        records.groupBy("route").count().agg(total(key_count), hot_keys).first()
    )
    parallelism = people.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(parallelism, math.ceil(num_records / PEOPLE_PER_TASK))
    is_hot_key = F.col("route").isin(hot_keys)
    # Leave same-day candidates to the dated pass, which finds them under a more selective key.
    in_this_pass = F.coalesce(
        F.col("signup_date") == F.col("account_signup_date"), F.lit(False)
    )
    in_this_pass = in_this_pass == dated

    local_records = records.where(~is_hot_key).withColumn(
        "task", F.pmod("route", num_tasks).cast("int")
    )
    blocks = _explode_blocking_keys(
        local_records.repartitionById(num_tasks, "task"), dated
    )
    local_pairs = (
        _find_candidates_by_date(blocks) if dated else _find_candidates_by_name(blocks)
    )
    local_pairs = local_pairs.select("task", *rows.columns, "namesakes", "account.*")
    hot_key_pairs = []
    if hot_keys:
        pairs = materialize(
            _find_candidates_by_join(
                _explode_blocking_keys(records.where(is_hot_key), dated)
            ),
            "pairs",
        )
        hot_key_pairs.append(
            _join_pair_details(
                pairs, _nullify_long_names(rows), _nullify_long_names(persons)
            ).where(in_this_pass)
        )
    local_pairs = local_pairs.dropna(subset=["row_id", "customer_id"]).where(
        in_this_pass
    )
    return _BlockingResult(local_pairs, hot_key_pairs, num_tasks)


def generate_candidate_pairs(
    rows: DataFrame, persons: DataFrame, **extra_cols: Column
) -> DataFrame:
    """Return candidate (row_id, customer_id) pairs with their smallest block size, ``namesakes``.

    Each row is also matched under any person's name within edit distance 1 of its own.

    ``extra_cols`` are expressions over a row's fields and the ``account_<field>`` columns, where
    names longer than ``MAX_NAME_LENGTH`` are null. If any are given, otherwise identical pairs
    may be collapsed into the one with the lowest id, with their count in ``pairs``.
    """
    run_pass = partial(
        _run_blocking_pass, _union_match_records(rows, persons), rows, persons
    )
    by_day, by_name = concurrently(
        rows.sparkSession, partial(run_pass, True), partial(run_pass, False)
    )
    pair_cols = ["row_id", "customer_id", *extra_cols]
    min_block_size = F.min("namesakes").alias("namesakes")

    def select_pair_columns(candidates: DataFrame, *passthrough_cols: str) -> DataFrame:
        exprs = [expr.alias(name) for name, expr in extra_cols.items()]
        return candidates.select(
            *passthrough_cols, "row_id", "customer_id", *exprs, "namesakes"
        )

    same_day_pairs, other_pairs = (
        select_pair_columns(result.local, "task")
        .groupBy("task", *pair_cols)
        .agg(min_block_size)
        for result in (by_day, by_name)
    )
    hot_key_pairs = map(select_pair_columns, by_day.crowded + by_name.crowded)
    other_pairs = reduce(DataFrame.union, hot_key_pairs, other_pairs.drop("task"))
    other_pairs = (
        other_pairs.repartition(by_name.tasks, "row_id")
        .groupBy(*pair_cols)
        .agg(min_block_size)
    )
    if extra_cols:
        grouped = same_day_pairs.groupBy("task", "row_id", "namesakes", *extra_cols)
        same_day_pairs = grouped.agg(
            F.min("customer_id").alias("customer_id"), F.count("*").alias("pairs")
        )
        other_pairs = other_pairs.withColumn("pairs", F.lit(1))
    return other_pairs.unionByName(same_day_pairs.drop("task"))


def _field_differences() -> dict[str, Column]:
    """Build comparisons between a row's fields and an account's; null where a value is missing."""
    edit_distance = F.levenshtein("name", "account_name", MAX_EDITS)
    num_missing_words = F.size(
        F.array_except(_tokenize_name("account_name"), _tokenize_name("name"))
    )
    return {
        "edits": edit_distance,
        "is_extended": (edit_distance < 0) & (num_missing_words == 0),
        "in_city": F.col("city") == F.col("account_city"),
        "days_apart": F.abs(F.datediff("signup_date", "account_signup_date")),
    }


def _comparison_features() -> dict[str, Column]:
    """Build model features from the field differences; nulls become 0 and so have no effect."""
    edit_distance, is_extended, is_same_city, days_apart = map(
        F.col, _field_differences()
    )
    features = {
        "same_name": edit_distance == 0,
        "name_one_edit_off": edit_distance == 1,
        "name_a_few_edits_off": edit_distance > 1,
        "name_extended": is_extended,
        "same_city": is_same_city,
        "other_city": ~is_same_city,
        "same_date": days_apart == 0,
        "other_date": days_apart > 0,
        "years_apart": days_apart / 365,
        "log_namesakes": F.log("namesakes"),
    }
    return {
        feature: zero_if_null(expr.cast("double")) for feature, expr in features.items()
    }


def build_pair_features(
    rows: DataFrame, persons: DataFrame, account_emails: DataFrame
) -> DataFrame:
    """Return candidate pairs with their features and an ``is_same`` label for matching emails.

    ``repeats`` is a frequency weight: the number of the row's pairs with identical features that
    this pair, the one with the lowest id, represents.
    """
    extra_cols = {
        "role": F.col("role"),
        "copies": F.col("copies"),
        **_field_differences(),
    }
    is_same = (F.col("role") != "link") & (F.col("customer_id") == F.col("owner"))
    # Don't collapse pairs with a long name or a shared email; they are resolved by joins below.
    pending_id = F.when(
        extra_cols["edits"].isNull() | is_same.isNull(), F.col("customer_id")
    )
    candidates = generate_candidate_pairs(
        rows.drop("email"), persons, **extra_cols, is_same=is_same, pending=pending_id
    )
    candidates = materialize(candidates, "pairs")
    resolved_pairs = candidates.where(F.isnull("pending")).drop("pending")
    pending_pairs = candidates.dropna(subset="pending").select(
        "row_id", "customer_id", "namesakes", "pairs"
    )
    pending_pairs = (
        _join_pair_details(materialize(pending_pairs, "pairs"), rows, persons)
        .join(
            account_emails.withColumn("is_owned", F.lit(True)),
            ["customer_id", "email"],
            "left",
        )
        .withColumns({**_field_differences(), "is_same": F.isnotnull("is_owned")})
    )
    return resolved_pairs.union(
        materialize(pending_pairs.select(*resolved_pairs.columns), "pairs")
    ).select(
        "row_id",
        "customer_id",
        "role",
        "is_same",
        (F.col("pairs") * F.col("copies")).alias("repeats"),
        *[expr.alias(feature) for feature, expr in _comparison_features().items()],
    )


def _with_person_id(accounts: DataFrame) -> DataFrame:
    """Give duplicate accounts their lowest id. Accounts with a null key field keep their own."""
    canonical_ids = accounts.groupBy(*PERSON_COLUMNS).agg(
        F.min("customer_id").alias("first_id")
    )
    joined = lookup_join(
        accounts, canonical_ids, PERSON_COLUMNS, ["customer_id"], "left"
    )
    return joined.withColumn("customer_id", F.coalesce("first_id", "customer_id")).drop(
        "first_id"
    )


def _assign_split_roles(rows: DataFrame, account_emails: DataFrame) -> DataFrame:
    """Deduplicate rows, adding a ``copies`` count, the email's sole ``owner`` and a ``role``.

    The role is 'link' if the email matches no account. Otherwise it is 'train', 'test' or
    'stranger' (a held-out row whose matching accounts are all hidden).
    """
    email_owners = account_emails.groupBy("email").agg(
        F.bool_and(_is_hidden_account()).alias("is_hidden"),
        F.when(F.count("*") == 1, F.min("customer_id")).alias("owner"),
    )
    holdout_role = F.when(F.col("is_hidden"), "stranger").otherwise("test")
    role = (
        F.when(F.isnull("is_hidden"), "link")
        .when(F.xxhash64("email") > HOLDOUT_HASH_THRESHOLD, holdout_role)
        .otherwise("train")
    )
    joined = lookup_join(rows, email_owners, "email", ["row_id"], "left")
    grouped = joined.groupBy(*rows.columns, "owner", role.alias("role"))
    return grouped.agg(F.count("*").alias("copies"))


def learned_customer_matching(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Link each legacy row without a usable email to its best match above ``min_probability``.

    Returns ``row_id``, ``customer_id`` and ``match_probability``. Also writes
    ``matching_model_quality``: precision and recall on held-out email-matched rows. These include
    'stranger' rows, whose accounts were hidden; linking one counts as a false positive.
    """
    sources = Sources(spark, data_dir)
    store = Store(spark, output_dir)
    accounts = materialize(
        _with_person_id(normalise_accounts(sources["shop_customers"])), "accounts"
    )
    account_emails = accounts.select("customer_id", "email").distinct()
    rows = _assign_split_roles(
        normalise_legacy_rows(sources["legacy_customers"]), account_emails
    )
    rows, persons = concurrently(
        spark,
        lambda: materialize(rows, "rows"),
        lambda: materialize(accounts.drop("email").distinct(), "persons"),
    )
    pairs = build_pair_features(rows, persons, account_emails)
    role = F.col("role")
    examples = pairs.where(role == "train")
    model = LogisticModel.fit(
        examples, list(_comparison_features()), "is_same", repeats="repeats"
    )

    likely_matches = pairs.withColumn("match_probability", model.probability()).where(
        F.col("match_probability") > min_probability
    )
    best_matches = top_k(
        likely_matches, "row_id", [F.desc("match_probability"), "customer_id"], 1
    )
    links = best_matches.where(role == "link").select(
        "row_id", "customer_id", "match_probability"
    )
    num_test_rows, num_hidden_rows = (
        rows.agg(F.count_if(role == split)).scalar() for split in ("test", "stranger")
    )
    metrics = (
        best_matches.where(role.isin("test", "stranger"))
        .agg(
            F.count("*").alias("linked_rows"),
            F.count_if("is_same").alias("correct_rows"),
            F.count_if(role == "stranger").alias("linked_strangers"),
        )
        .withColumns(
            {"held_out_rows": num_test_rows, "held_out_strangers": num_hidden_rows}
        )
        .withColumn("precision", safe_divide("correct_rows", "linked_rows"))
        .withColumn("recall", safe_divide("correct_rows", "held_out_rows"))
    )
    stored_links, _ = concurrently(
        spark,
        lambda: store.replace("learned_customer_matching", links),
        lambda: store.replace("matching_model_quality", metrics),
    )
    return stored_links
