"""Shared DuckDB SQL fragments, written for readability rather than performance."""

DAY = "DATE '2026-05-29'"

_OCTET = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"


def with_apex(query: str, name_expr: str, apex_col: str = "apex") -> str:
    """Add the apex domain of ``name_expr`` to a query by checking each suffix against the public suffix rules."""
    return f"""
WITH named AS (SELECT *, rtrim({name_expr}, '.') AS bare_name FROM ({query})),
split AS (SELECT DISTINCT bare_name, string_split(bare_name, '.') AS parts FROM named),
tails AS (SELECT bare_name, parts, unnest(range(1, len(parts) + 1)) AS depth FROM split),
spellings AS (
    SELECT bare_name, parts, depth, unnest([
        array_to_string(parts[len(parts) - depth + 1:], '.'),
        array_to_string(['*'] || parts[len(parts) - depth + 2:], '.')]) AS tail
    FROM tails),
depths AS (
    SELECT bare_name, parts, coalesce(
        max(depth - 1) FILTER ('!' || tail IN (SELECT suffix_rule FROM public_suffixes)),
        max(depth) FILTER (tail IN (SELECT suffix_rule FROM public_suffixes WHERE suffix_rule NOT LIKE '!%')),
        1) AS depth
    FROM spellings GROUP BY ALL)
SELECT named.* EXCLUDE (bare_name),
       CASE WHEN list_contains(parts, '') OR len(parts) <= depth THEN ''
            ELSE array_to_string(parts[len(parts) - depth:], '.') END AS {apex_col}
FROM named JOIN depths USING (bare_name)"""


def joined(expr: str, condition: str = "true") -> str:
    """Build an aggregate that concatenates the distinct values matching ``condition``, sorted and comma-separated."""
    return f"coalesce(string_agg(DISTINCT {expr}, ',' ORDER BY {expr}) FILTER ({condition}), '')"


def clean(name_expr: str) -> str:
    return f"lower(rtrim({name_expr}, '.'))"


def utc_day(timestamp_expr: str) -> str:
    return f"make_timestamp(epoch_us({timestamp_expr}))::DATE"


def parse_unsigned(text: str, max_value: int) -> str:
    number = f"try_cast({text} AS BIGINT)"
    return f"CASE WHEN regexp_full_match({text}, '[0-9]+') AND {number} <= {max_value} THEN {number} END"


def ip4(text: str) -> str:
    octets = " + ".join(
        f"try_cast(split_part({text}, '.', {n}) AS BIGINT) * {256 ** (4 - n)}"
        for n in range(1, 5)
    )
    return rf"CASE WHEN regexp_full_match({text}, '{_OCTET}(\.{_OCTET}){{3}}') THEN {octets} END"


def collapsed(label: str) -> str:
    return rf"coalesce(nullif(regexp_replace({label}, '^\p{{Nd}}+|\p{{Nd}}+$', '', 'g'), ''), {label})"


def json_string(text: str, field: str) -> str:
    json_args = f"try_cast({text} AS JSON), '$.{field}'"
    return f"CASE WHEN json_type({json_args}) = 'VARCHAR' THEN json_extract_string({json_args}) END"


def edit_distance(text: str, term: str) -> str:
    """Build an expression for the Levenshtein distance in code points.

    DuckDB counts bytes, so each code point is first mapped to a single-byte placeholder.
    """

    def encode_single_byte(expr: str) -> str:
        placeholders = f"[chr(instr({term}, c)::INT + 1) FOR c IN regexp_extract_all({expr}, '(?s).')]"
        return f"coalesce(array_to_string({placeholders}, ''), '')"

    return f"levenshtein({encode_single_byte(text)}, {encode_single_byte(term)})"


def profile_aggregates(type_col: str) -> str:
    """Build the aggregate expressions for an infrastructure profile, reading the record type from ``type_col``."""
    first_nameserver = f"coalesce(min(response) FILTER ({type_col} = 'NS'), '')"
    return f"""
    {joined("response", f"{type_col} = 'A'")} AS a_records,
    {joined("response", f"{type_col} = 'AAAA'")} AS aaaa_records,
    {joined("response", f"{type_col} = 'NS'")} AS nameservers,
    {joined("response", f"{type_col} = 'MX'")} AS mx_records,
    CASE WHEN contains(ltrim({first_nameserver}, '.'), '.')
         THEN array_to_string(string_split({first_nameserver}, '.')[-2:], '.')
         ELSE {first_nameserver} END AS ns_apex,
    bool_or({type_col} IN ('DS', 'DNSKEY')) AS has_dnssec,
    count(*) AS record_count"""


def with_name_features(query: str) -> str:
    """Add lexical features of the domain name to a query that has ``tld`` and ``fqdn`` columns."""

    def count_matches(pattern: str) -> str:
        return f"len(regexp_extract_all(label, '{pattern}'))::INT"

    def match_ratio(pattern: str) -> str:
        return f"round_even(10000 * {count_matches(pattern)} / greatest(length(label), 1), 0) / 10000"

    digit = r"\p{Nd}"
    return f"""
SELECT *, {collapsed("label")} AS collapsed, length(label)::INT AS label_len,
       {count_matches("-")} AS hyphen_count, {count_matches(digit)} AS digit_count,
       {count_matches(r"\pL")} AS alpha_count, regexp_matches(label, '(19|20){digit}{digit}') AS has_year_token,
       {match_ratio("[aeiou]")} AS vowel_ratio, {match_ratio(digit)} AS digit_ratio
FROM (SELECT *, array_to_string(list_reverse(string_split(fqdn, '.')), '.') AS fqdn_reversed,
             CASE WHEN ends_with(fqdn, '.' || tld) THEN left(fqdn, length(fqdn) - length(tld) - 1) ELSE fqdn END AS sld,
             lower(split_part(sld, '.', 1)) AS label
      FROM ({query}))"""


FLAGGED_DOMAINS = "SELECT DISTINCT lower(fqdn) FROM domain_verdicts WHERE verdict = 'abusive' AND fqdn IS NOT NULL"

# Append to a WITH RECURSIVE clause that defines the CTEs domains (apex) and neighbours (apex, other).
CONNECTED_COMPONENTS = """
least_known (apex, cluster_id) USING KEY (apex) AS (
    SELECT apex, apex FROM domains
    UNION ALL
    SELECT n.other, min(changed.cluster_id)
    FROM least_known AS changed JOIN neighbours AS n ON n.apex = changed.apex
    JOIN recurring.least_known AS known ON known.apex = n.other AND changed.cluster_id < known.cluster_id
    GROUP BY n.other)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM least_known"""
