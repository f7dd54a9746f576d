"""Parse zone files into DNS records and delegations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from apexwatch.functions.names import normalize_name
from apexwatch.functions.parsing import INT32_MAX, parse_unsigned
from apexwatch.operators.common import compare_sets, evaluate_once, filter_non_empty
from apexwatch.operators.profiles import PROFILE_TYPES, aggregate_profiles
from apexwatch.operators.records import filter_domain_records, filter_records
from apexwatch.operators.suffixes import SuffixList

CHUNK_LINES = 20_000


def parse_records(lines: DataFrame, suffixes: SuffixList) -> DataFrame:
    """Parse complete ``owner. ttl IN type data`` lines into typed records and add the owner's apex."""
    metadata_cols = [column for column in lines.columns if column != "line"]
    parsed = (
        _with_fields(lines)
        .filter(_is_record())
        .selectExpr(
            *metadata_cols,
            "get(fields, 0) AS owner",
            "try_cast(get(fields, 1) AS INT) AS ttl",
            "upper(get(fields, 3)) AS record_type",
            "get(fields, 4) AS data",
            "substring_index(get(fields, 4), ' ', -1) AS host",
        )
    )
    response = F.when(
        F.expr("record_type IN ('NS', 'MX', 'CNAME')"), normalize_name("host")
    ).otherwise(F.col("data"))
    records = parsed.withColumns(
        {"owner": normalize_name("owner"), "response": response}
    )
    return suffixes.with_apex(records, "owner").select(
        *metadata_cols, "owner", "apex", "ttl", "record_type", "response"
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that are not complete records, excluding blank lines and comments."""
    return (
        _with_fields(lines)
        .filter(~_is_record() & F.expr(r"line RLIKE '^[ \\t]*+[^;]'"))
        .select(*lines.columns)
    )


def _with_text(lines: DataFrame) -> DataFrame:
    """Add ``text``, the line with whitespace collapsed to single spaces. Most lines skip the regex."""
    normalized = lines.withColumn("text", F.expr(r"rtrim(replace(line, '\t', ' '))"))
    return normalized.withColumn(
        "text",
        F.expr("if(contains(text, '  '), regexp_replace(text, ' +', ' '), text)"),
    )


def _with_fields(lines: DataFrame) -> DataFrame:
    return evaluate_once(_with_text(lines), "fields", F.expr("split(text, ' ', 5)"))


def _is_record() -> Column:
    return (
        F.expr(
            """size(fields) = 5 AND NOT startswith(line, ';') AND NOT startswith(line, '$')
           AND endswith(get(fields, 0), '.') AND lower(get(fields, 2)) = 'in'"""
        )
        & F.isnotnull(parse_unsigned(F.get("fields", 1), INT32_MAX))
    )


def filter_delegation_records(zone_records: DataFrame) -> DataFrame:
    """Return the zone records that describe a registered domain's infrastructure."""
    records = zone_records.withColumnRenamed("record_type", "query_type")
    return filter_non_empty(filter_records(records, PROFILE_TYPES), "apex")


def roll_up_by_apex(zone_records: DataFrame) -> DataFrame:
    """Aggregate one profile per TLD, day and apex. Subdomain records, such as glue, roll up to their apex."""
    return aggregate_profiles(
        filter_delegation_records(zone_records), ["apex", "tld", "snapshot_date"]
    )


def parse_short_form_records(
    lines: DataFrame, chunk_lines: int = CHUNK_LINES
) -> DataFrame:
    """Parse infrastructure records from files that use ``$ORIGIN``, ``$TTL``, relative names and omitted owners.

    Each line depends on the preceding ones. To avoid reading a whole file in one task, settings are forward-filled
    within each chunk, and a second pass over one summary row per chunk propagates them across chunks.
    """
    filled = _with_settings_in_chunk(lines, chunk_lines)
    resolved = filled.join(
        _get_inherited_settings(filled), ["file_id", "chunk"]
    ).withColumns(
        {
            "origin": F.coalesce("origin", "inherited_origin"),
            "default_ttl": F.expr("coalesce(default_ttl, inherited_ttl, 0)"),
            "owner": F.coalesce(_owner_in_chunk(), "inherited_owner"),
        }
    )
    records = _with_record_fields(
        resolved.filter("owner IS NOT NULL AND NOT startswith(text, '$')")
    )
    response = F.when(
        F.expr("record_type IN ('NS', 'MX')"), normalize_name("host")
    ).otherwise(F.col("data"))
    return (
        records.filter(F.col("record_type").isin(*PROFILE_TYPES))
        .withColumn(
            "host",
            _to_absolute_name(F.substring_index("data", " ", -1), F.col("origin")),
        )
        .select(
            "file_id",
            "line_no",
            normalize_name("owner").alias("owner"),
            F.expr("int(coalesce(ttl, default_ttl)) AS ttl"),
            "record_type",
            response.alias("response"),
        )
    )


def expand_short_form_lines(lines: DataFrame) -> DataFrame:
    """Rewrite each infrastructure record as a self-contained line, leaving other lines unchanged."""
    expanded = parse_short_form_records(lines).selectExpr(
        "file_id",
        "line_no",
        "concat_ws(' ', owner || '.', string(ttl), 'IN', record_type, response) AS full_line",
    )
    joined = lines.join(expanded, ["file_id", "line_no"], "left")
    return joined.withColumn("line", F.coalesce("full_line", "line")).select(
        *lines.columns
    )


def _with_record_fields(df: DataFrame) -> DataFrame:
    """Split ``text`` into an optional ``ttl``, a ``record_type`` and its ``data``, skipping owner and class."""
    tokenized = evaluate_once(df, "fields", F.split("text", " "))
    with_ttl = tokenized.withColumn(
        "ttl", parse_unsigned(F.get("fields", 1), INT32_MAX)
    )
    class_idx = "if(ttl IS NULL, 1, 2)"
    with_type_idx = evaluate_once(
        with_ttl,
        "type_at",
        F.expr(f"{class_idx} + if(lower(get(fields, {class_idx})) = 'in', 1, 0)"),
    )
    return with_type_idx.filter("size(fields) > type_at + 1").selectExpr(
        "*",
        "upper(get(fields, type_at)) AS record_type",
        "substring_index(text, ' ', type_at + 1 - size(fields)) AS data",
    )


def _with_settings_in_chunk(lines: DataFrame, chunk_lines: int) -> DataFrame:
    """Forward-fill ``origin``, ``default_ttl`` and the explicit ``owner`` within each chunk. Each is null until set."""
    parsed = _with_text(lines.filter("NOT startswith(line, ';')")).selectExpr(
        "file_id",
        "line_no",
        "tld",
        "text",
        f"line_no div {chunk_lines:d} AS chunk",
        "if(startswith(text, '$ORIGIN '), split_part(text, ' ', 2), NULL) AS origin",
        "if(startswith(text, '$TTL '), split_part(text, ' ', 2), NULL) AS default_ttl",
        "if(startswith(text, '$'), '', substring_index(text, ' ', 1)) AS name",
    )
    chunk_window = (
        Window.partitionBy("file_id", "chunk")
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def forward_fill(column: Column) -> Column:
        return F.last(column, ignorenulls=True).over(chunk_window)

    settings = {
        "origin": forward_fill(F.col("origin")),
        "default_ttl": forward_fill(parse_unsigned(F.col("default_ttl"), INT32_MAX)),
    }
    explicit_owner = F.expr("if(name != '', struct(name, origin), NULL)")
    return parsed.withColumns(settings).withColumn(
        "owner", forward_fill(explicit_owner)
    )


def _get_inherited_settings(filled: DataFrame) -> DataFrame:
    """Return the origin, default TTL and owner in effect at the start of each chunk."""
    preceding_chunks = (
        Window.partitionBy("file_id")
        .orderBy("chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        filled.groupBy("file_id", "chunk")
        .agg(
            F.expr(
                "max_by(struct(tld, origin, default_ttl, owner), line_no) AS last_line"
            )
        )
        .select("file_id", "chunk", "last_line.*")
        .withColumn(
            "inherited_origin",
            F.coalesce(
                F.last("origin", ignorenulls=True).over(preceding_chunks), "tld"
            ),
        )
        .select(
            "file_id",
            "chunk",
            "inherited_origin",
            F.last("default_ttl", ignorenulls=True)
            .over(preceding_chunks)
            .alias("inherited_ttl"),
            F.last(_owner_in_chunk(), ignorenulls=True)
            .over(preceding_chunks)
            .alias("inherited_owner"),
        )
    )


def _owner_in_chunk() -> Column:
    return _to_absolute_name(
        F.col("owner.name"), F.coalesce("owner.origin", "inherited_origin")
    )


def _to_absolute_name(name: Column, origin: Column) -> Column:
    return (
        F.when(name == "@", origin)
        .when(name.endswith("."), name)
        .otherwise(F.concat(name, F.lit("."), origin))
    )


def find_delegation_mismatches(
    zone_records: DataFrame, records: DataFrame
) -> DataFrame:
    """Find domains whose zone nameservers differ from those measured that day, a sign of hijacking or stale config."""
    zone_ns = filter_delegation_records(zone_records).filter(
        "query_type = 'NS' AND owner = apex"
    )
    measured_ns = filter_domain_records(records, ["NS"]).filter("query_name = apex")
    hosts = compare_sets(
        in_zone=zone_ns.selectExpr(
            "apex", "snapshot_date AS observed_date", "response AS host"
        ),
        measured=measured_ns.selectExpr(
            "lower(apex) AS apex", "observed_date", "lower(response) AS host"
        ),
    )
    return (
        hosts.groupBy("apex", "observed_date")
        .agg(
            F.expr(
                "sort_array(collect_list(if(measured, NULL, host))) AS only_in_zone"
            ),
            F.expr(
                "sort_array(collect_list(if(in_zone, NULL, host))) AS only_measured"
            ),
            F.expr("count_if(in_zone AND measured) AS shared"),
        )
        .filter("shared + least(size(only_in_zone), size(only_measured)) > 0")
        .filter("size(only_in_zone) + size(only_measured) > 0")
    )
