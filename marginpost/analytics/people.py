"""Sales hierarchy audits that detect missing, incorrect or misrouted reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginpost.functions.numbers import money
from marginpost.operators.audience import Audience, build_roster
from marginpost.operators.cleaning import clean_lines, is_reported, rejection_reason
from marginpost.operators.directory import MANAGER, SALES_REP, Role, build_directory
from marginpost.operators.normalize import cast_money_columns
from marginpost.scale.graphs import shortest_paths, connected_components
from marginpost.scale.joins import LookupTable
from marginpost.scale.staging import stage

# Maps each role to its (person email, superior email) columns.
_REPORTING_LINKS = {
    "sales_rep": ("rep_email", "manager_email"),
    "manager": ("manager_email", "rvp_email"),
    "rvp": ("rvp_email", "vp_email"),
}


def find_recipients_without_data(lines: DataFrame) -> DataFrame:
    """Find the managers and reps in a raw extract whose sheets would be empty, with the reason."""

    def build_recipient(role: Role) -> Column:
        recipient_type = F.lit(role.recipient_type)
        return F.struct(
            recipient_type.alias("recipient_type"),
            F.col(role.email).alias("recipient_email"),
        )

    is_valid = rejection_reason().isNull()
    is_email_missing = F.isnull("recipient_email")
    reason = (
        F.when(is_email_missing, "no_address")
        .when(F.count_if("is_kept") == 0, "all_dropped")
        .when(F.count_if(F.col("is_kept") & is_reported()) == 0, "no_report_lines")
    )
    recipients = F.inline(F.array(build_recipient(MANAGER), build_recipient(SALES_REP)))
    return (
        lines.select("category", is_valid.alias("is_kept"), recipients)
        .filter(
            ~is_email_missing | (F.col("recipient_type") == SALES_REP.recipient_type)
        )
        .groupBy("recipient_type", "recipient_email")
        .agg(reason.alias("reason"), F.count("*").alias("raw_lines"))
        .filter(F.col("reason").isNotNull())
    )


def find_misrouted_lines(lines: DataFrame) -> DataFrame:
    """Find where routing by name sends a manager another email's lines or omits their own."""
    cleaned = clean_lines(lines)
    managers = Audience.everyone(cleaned, MANAGER)
    manager_totals = stage(
        cleaned.groupBy(F.col("manager_email").alias("line_email"), "manager_name").agg(
            F.count("*").alias("n_lines"),
            F.sum(money("gross_sales")).alias("gross_sales"),
        )
    )
    email_matches = F.col("line_email") == F.col("recipient_email")
    name_matches = F.coalesce(
        F.col("manager_name") == F.col("recipient_name"), F.lit(False)
    )
    misrouted = managers.route(manager_totals, spread_by="line_email").filter(
        ~email_matches
    )
    undelivered = manager_totals.join(managers.members, email_matches).filter(
        ~name_matches
    )
    return misrouted.unionByName(undelivered).select(
        "recipient_email",
        "line_email",
        F.col("manager_name").alias("line_name"),
        F.when(email_matches, "lost").otherwise("foreign").alias("kind"),
        "n_lines",
        "gross_sales",
    )


def find_hierarchy_conflicts(lines: DataFrame) -> DataFrame:
    """List the superiors of anyone with more than one, marking the most frequent as ``is_main``."""
    person_keys = ["person_role", "person_email"]
    links = stage(
        _extract_reporting_links(lines)
        .groupBy(*person_keys, "superior_email")
        .agg(F.count("*").alias("n_lines"))
    )
    main_superior = F.min_by(
        "superior_email", F.struct(-F.col("n_lines"), "superior_email")
    )
    superior_counts = links.groupBy(*person_keys).agg(
        F.count("*").alias("superiors"), main_superior.alias("main")
    )
    return links.join(
        superior_counts.filter(F.col("superiors") > 1), person_keys
    ).select(
        *links.columns, (F.col("superior_email") == F.col("main")).alias("is_main")
    )


def build_reporting_chains(lines: DataFrame) -> DataFrame:
    """Return each person's direct and indirect superiors, flagging pairs in a reporting cycle."""
    edges = _extract_reporting_links(lines).drop("person_role").toDF("source", "target")
    paths = shortest_paths(
        edges.filter((F.col("source") != "") & (F.col("target") != ""))
    )
    reverse_paths = paths.select("target", "source", F.lit(True)).toDF(
        "source", "target", "in_loop"
    )
    chains = paths.join(reverse_paths, ["source", "target"], "left").fillna(
        {"in_loop": False}
    )
    return chains.withColumnsRenamed(
        {"source": "person_email", "target": "superior_email"}
    )


def cluster_identities(lines: DataFrame) -> DataFrame:
    """Cluster rep and manager emails into connected components linked by shared names."""

    def build_identity(role: Role) -> Column:
        return F.struct(
            F.col(role.email).alias("email"), F.col(role.name).alias("name")
        )

    identities = stage(
        lines.select(
            F.inline(F.array(build_identity(SALES_REP), build_identity(MANAGER)))
        )
        .withColumns({name: F.lower(F.trim(name)) for name in ("email", "name")})
        .distinct()
    ).filter((F.col("email") != "") & (F.col("name") != ""))

    # Represent each name by its smallest email, so only shared names link distinct nodes.
    canonical_emails = LookupTable(
        identities.groupBy("name").agg(F.min("email").alias("holder")), ["name"]
    )
    with_canonical = canonical_emails.join(identities, spread_by="email")
    components = connected_components(
        with_canonical.select("email", "holder").toDF("source", "target")
    )
    members = (
        with_canonical.groupBy("email")
        .agg(F.count_if(F.col("email") == F.col("holder")).alias("names_held"))
        .join(components.withColumnRenamed("node", "email"), "email", "left")
        .withColumn("cluster_email", F.coalesce("root", "email"))
    )
    cluster_sizes = members.groupBy("cluster_email").agg(
        F.count("*").alias("n_addresses"), F.sum("names_held").alias("n_names")
    )
    with_sizes = LookupTable(cluster_sizes, ["cluster_email"]).join(
        members, spread_by="email"
    )
    return with_sizes.select("email", "cluster_email", "n_addresses", "n_names")


def audit_exclusions(lines: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Classify each manually maintained exclusion entry so that ineffective ones can be fixed.

    ``finding`` is 'in_effect' if the entry excludes a manager. Near matches are 'padded',
    'wrong_list' or 'unknown_list', and those managers still receive their reports. All other
    entries are 'no_match'. ``n_managers`` counts the managers an entry excludes or nearly matches.
    """
    values_by_list = F.create_map(
        F.lit("name"), "recipient_name", F.lit("email"), "recipient_email"
    )
    manager_identifiers = build_directory(clean_lines(lines), MANAGER).select(
        F.explode(values_by_list).alias("kind", "text")
    )
    trimmed_text_matches = F.lower(F.trim("entry_text")) == F.lower(F.trim("text"))
    list_matches = F.col("list_name") == F.col("kind")
    finding = (
        F.when(
            F.bool_or(list_matches & (F.lower("entry_text") == F.lower("text"))),
            "in_effect",
        )
        .when(F.bool_or(list_matches), "padded")
        .when(F.count("kind") == 0, "no_match")
        .when(F.col("list_name").isin("name", "email"), "wrong_list")
        .otherwise("unknown_list")
    )
    return (
        exclusions.distinct()
        .join(manager_identifiers, trimmed_text_matches, "left")
        .groupBy("list_name", "entry_text")
        .agg(finding.alias("finding"), F.count("kind").alias("n_managers"))
    )


def report_coverage(lines: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Total each RVP's Basement and Attic lines by who receives them: manager, rep, both or none.

    RVP names are lowercased but not trimmed, as in report runs, so a whitespace-padded name appears
    as a separate region.
    """
    cleaned = clean_lines(lines)
    has_manager = F.col("manager_email").isNotNull()
    # Cleaning drops lines without a manager email, so null their join keys to prevent matches.
    join_keys = [
        F.when(has_manager, F.col(name)).alias(name)
        for name in ("manager_name", "rep_email")
    ]
    sum_exprs = [
        F.sum(name).alias(name) for name in ("n_lines", "gross_sales", "opp_to_floor")
    ]
    totals = (
        cast_money_columns(lines.filter(is_reported()))
        .withColumn("n_lines", F.lit(1))
        .groupBy(F.lower("rvp_name").alias("rvp"), "category", *join_keys)
        .agg(*sum_exprs)
    )
    coverage_flags = {
        "reaches_manager": (MANAGER, exclusions),
        "reaches_rep": (SALES_REP, None),
    }
    for flag, (role, role_exclusions) in coverage_flags.items():
        recipients = build_roster(cleaned, role, role_exclusions).filter(
            F.isnull("skip_reason")
        )
        covered_keys = recipients.select(role.recipient_key, F.lit(True)).toDF(
            role.served_by, flag
        )
        totals = totals.join(covered_keys.distinct(), role.served_by, "left").fillna(
            {flag: False}
        )
    return totals.groupBy("rvp", "category", *coverage_flags).agg(*sum_exprs)


def _extract_reporting_links(lines: DataFrame) -> DataFrame:
    links = [
        F.struct(
            F.lit(role).alias("person_role"),
            F.lower(person_column).alias("person_email"),
            F.lower(superior_column).alias("superior_email"),
        )
        for role, (person_column, superior_column) in _REPORTING_LINKS.items()
    ]
    return lines.select(F.inline(F.array(*links))).dropna()
