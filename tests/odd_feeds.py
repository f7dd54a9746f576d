"""Small feed tables covering edge cases. All names, addresses and corrupted lines are synthetic."""

import json
from datetime import datetime

from tests.support import at, may

_VALUE_COLUMNS = {
    "A": "ip4_address",
    "AAAA": "ip6_address",
    "NS": "ns_address",
    "MX": "mx_address",
    "CNAME": "cname_name",
    "DNAME": "dname_name",
    "SOA": "soa_mname",
    "DS": "ds_key_tag",
    "DNSKEY": "dnskey_algorithm",
}


def make_measurement(
    name: str,
    kind: str | None,
    value: object,
    day: int = 29,
    source: str = "xa",
    **fields,
) -> dict:
    return {
        "query_name": name,
        "query_type": "A",
        "response_type": kind,
        "response_name": name,
        "response_ttl": 3600,
        _VALUE_COLUMNS.get(kind, "txt_text"): value,
        "basis": "toplist" if source in ("blend", "panel") else "zonefile",
        "source": source,
        "data_date": may(day),
        **fields,
    }


def certificate(
    index: int, timestamp: datetime, *names: str | None, log: str = "oak", **resolved
) -> tuple:
    return index, log, timestamp, [{"dns_name": name, **resolved} for name in names]


def payload(
    name: object,
    event_time: datetime | str,
    topic: str = "newly_registered_domain",
    action: str = "add",
) -> str:
    formatted_time = (
        event_time
        if isinstance(event_time, str)
        else f"{event_time:%Y-%m-%dT%H:%M:%SZ}"
    )
    return json.dumps(
        {"topic": topic, "name": name, "action": action, "event_time": formatted_time}
    )


def whois(start: str, end: str, **fields) -> str:
    return json.dumps({"start_address": start, "end_address": end, **fields})


_ROUTING_FIELDS = {
    "country": "QM",
    "as_number": "64500",
    "as_full": "Host One",
    "ip_prefix": "10.20.0.0/24",
}

DNS_MEASUREMENTS = [
    # History of one domain: duplicates, a gap, a hosting change, a date past retention and a future date.
    *(
        make_measurement("shop.xa.", "A", "10.20.0.10", day, **_ROUTING_FIELDS)
        for day in (-151, -150, 18, 24, 24, 29, 29, 30)
    ),
    *(
        make_measurement("shop.xa.", "NS", "ns1.parkvelo.example.", day)
        for day in (24, 26)
    ),
    make_measurement("shop.xa.", "A", "10.20.0.11", 26, **_ROUTING_FIELDS),
    make_measurement("shop.xa.", "NS", "ns1.host.co.qm..", 29),
    make_measurement("shop.xa", "NS", "NS2.Other.example", 29),
    make_measurement("shop.xa.", "MX", "mx1.zinamail.example."),
    make_measurement("shop.xa.", "TXT", '"v=spf1 include:zinamail.example" " ~all"'),
    make_measurement("shop.xa.", "DS", None),
    make_measurement("shop.xa.", "DNSKEY", 13, 26),
    make_measurement(
        "www.shop.xa..",
        "AAAA",
        "2001:db8::1",
        ip_prefix="2001:db8::/32",
        response_ttl=None,
    ),
    make_measurement("shop.xa.", "A", "10.20.0.12", source="blend"),
    make_measurement("shop.xa.", "NS", "NS1.host.co.qm.", source="blend"),
    make_measurement("shop.xa.", "A", "10.20.0.13", 22, source="panel"),
    make_measurement("Shop.XA.", "A", "10.20.0.10", **_ROUTING_FIELDS),
    make_measurement("toponly.xa.", "MX", "mail.gone.example.", source="blend"),
    make_measurement("old.example.", "NS", "ns1.parkvelo.example.", source="example"),
    make_measurement("old.example.", "NS", "ns9.elsewhere.xa.", source="example"),
    make_measurement("old.example.", "TXT", "v=spf1 -all", source="example"),
    make_measurement("old.example.", "TXT", "v=spf1 +all", source="example"),
    make_measurement("zorvelbank-login.xa.", "NS", "localhost."),
    make_measurement("zorvelbank-login.xa.", "A", "10.20.0.10", **_ROUTING_FIELDS),
    make_measurement("zorvelbank-login.xa.", "TXT", "V=SPF1 redirect=shop.xa"),
    # Names without an apex, and names matching public suffix wildcard and exception rules.
    *(
        make_measurement(name, "NS", ".lead.example.", source="qm")
        for name in (
            ".",
            "",
            "qm.",
            "co.qm.",
            "a..b.qm.",
            ".c.qm.",
            "x.qn.",
            "a.b.x.qn.",
            "w.city.qn.",
            "a.gov.qm.",
        )
    ),
    make_measurement("w.x.school.ac.qm.", "SOA", "primary.xa.", 28, source="qm"),
    make_measurement("b.gov.qm.", "DNAME", "shop.xa.", source="gov.qm"),
    # Code point order differs from UTF-16 order for these two.
    make_measurement("sorted.xa.", "NS", "\U0001f600.xa."),
    make_measurement("sorted.xa.", "NS", "ａ.xa."),
    # Invalid responses. Source xe has no valid records, and source xf is stale.
    make_measurement("shop.xa.", "MX", "."),
    make_measurement("shop.xa.", "A", None),
    make_measurement("shop.xa.", "A", ""),
    make_measurement("shop.xa.", None, "no answer"),
    make_measurement("a.xe.", "RRSIG", "signature", source="xe"),
    make_measurement("a.xf.", "A", "10.0.0.1", 3, source="xf"),
    make_measurement("text.xb.", "TXT", "two\nlines and a dot.", 27, source="xb"),
    *(
        make_measurement(
            "odd.xb.",
            "A",
            address,
            27,
            source="xb",
            as_number=asn,
            ip_prefix="240.0.0.0/4",
        )
        for address, asn in [
            ("240.0.0.1", "4294967295"),
            ("255.255.255.255", "4294967296"),
            ("10.020.0.1", "64532_64901"),
            (" 10.0.1.7", "-1"),
            ("10.0.1.7", " 7"),
            ("10.0.2.7\n", "99999999999999999999"),
        ]
    ),
    # A CNAME chain, an alias with two targets, a cycle and an alias pointing into the cycle.
    *(
        make_measurement("alias.xa.", "CNAME", target, response_name=alias)
        for alias, target in [
            ("Alias.xa.", "b.cdn.example."),
            ("b.cdn.example.", "c.cdn.example"),
            ("b.cdn.example.", "z.cdn.example."),
            ("c.cdn.example.", "shop.xa."),
            ("in.xa.", "ping.xa."),
            ("ping.xa.", "pong.xa."),
            ("pong.xa.", "ping.xa."),
            ("self.xa.", "self.xa."),
            (None, "shop.xa."),
            ("empty.xa.", "."),
        ]
    ),
    # A fast-flux domain, a host just above the hub threshold and one exactly at the threshold.
    *(
        make_measurement(
            "flux.xa.",
            "A",
            f"10.9.0.{n}",
            20 + n // 2,
            response_ttl=30 + n,
            as_number=str(n % 4),
        )
        for n in range(20)
    ),
    *(
        make_measurement(f"series{n}.xa.", "NS", "ns1.parkvelo.example.")
        for n in range(49)
    ),
    *(make_measurement(f"series{n}.xa.", "MX", "mx.small.example.") for n in range(50)),
    make_measurement("series7.xa.", "A", "10.20.0.11"),
]

_XA_NAMES = [
    *(
        b"shop.xa",
        b"shop.xa",
        b"Shop.XA",
        b"toponly.xa",
        b"flux.xa",
        b"elsewhere.xb",
        b'a,b"c.xa',
        b".xa",
        b"xa",
    ),
    *(b"", b" \t", b"  padded.xa\r", " wide.xa　".encode(), "﻿marked.xa".encode()),
    *(b"bad\xff\xfe.xa", b"cut\xe2\x82.xa", b"surrogate\xed\xa0\x80.xa"),
    *(
        b"zorvelbank.xa",
        b"zorvelbank-login.xa",
        b"zorvlbank.xa",
        b"zorvelbnak.xa",
        b"secure-2024-qix-7.xa",
    ),
    *(
        "zörvelbank.xa".encode(),
        b"xn--zrvelbank-07a.xa",
        b"XN--zrvelbank-07A.xa",
        b"xn--99999999.xa",
        b"xn--.xa",
    ),
    *(
        "19٢٠shop.xa".encode(),
        b"12345.xa",
        b"a" + b"b" * 31 + b".xa",
        b"studio.xa",
        b"stadia.xa",
    ),
    *(f"series{n}.xa".encode() for n in range(5)),
    *(f"long-lived-flower-shop{suffix}.xa".encode() for suffix in ("", "s", "-24")),
]

APEX_LIST_LINES = [
    *(("xa", may(25), line) for line in _XA_NAMES),
    *(("xa", may(day), b"shop.xa") for day in range(-31, 25, 7)),
    *(("xa", may(day), b"flux.xa") for day in (4, 30)),
    ("xb", may(27), b"odd.xb"),
    ("xb", may(27), b"series9.xb"),
    # Recent lists are all blank, so the latest valid snapshot is much older.
    ("xc", may(1), b"quiet.xc"),
    *(("xc", may(day), b" ") for day in (8, 15, 22, 28)),
    ("xd", may(-100), b"stale.xd"),
    # The zone feed also covers this TLD on one of these dates.
    ("example", may(29), b"overruled.example"),
    ("example", may(28), b"listed.example"),
]

_ZONE_FILES = [
    (
        "example",
        26,
        [
            "old.example. 60 IN NS ns1.parkvelo.example.",
            "back.example. 60 IN NS ns.first.xa.",
        ],
    ),
    (
        "example",
        27,
        [
            "old.example. 60 IN NS ns1.parkvelo.example.",
            "brief.example. 60 IN DS 1 13 2 AB",
        ],
    ),
    (
        "example",
        28,
        [
            "; nothing was exported",
            "example. 60 IN SOA a.nic.example. admin.example. 1 2 3 4 5",
        ],
    ),
    (
        "example",
        29,
        [
            "OLD.Example.\t900\tin\tns\tNS1.parkvelo.example.",
            "old.example.  60   IN  NS   ns2.parkvelo.example.  ",
            "old.example. 60 IN MX 10 .",
            'old.example. 60 IN TXT "a  b" ; not a comment',
            "ns.old.example. 2147483647 IN A 10.0.1.7",
            "back.example. 60 IN NS ns.second.xa.",
            "big.example. 2147483648 IN NS ns.xa.",
            "chaos.example. 60 CH NS ns.xa.",
            "cut.example. 60 IN NS",
            " indented.example. 60 IN NS ns.xa.",
            "",
            "\t",
        ],
    ),
    (
        "example",
        29,
        [
            "verify-zorvelbank-123.example. 60 IN NS ns.xa.",
            "listed.example. 60 IN AAAA 2001:DB8::1",
        ]
        * 2,
    ),
    ("example", 30, ["future.example. 60 IN NS ns.xa."]),
    ("test", 29, ["first.test. 60 IN NS ns1.parkvelo.example."]),
    (
        "alt",
        29,
        [
            " NS orphan",
            "early NS ns",
            "$TTL 300",
            "$ORIGIN sub.alt.",
            " 60 MX 10 @",
            "@ in a 10.0.0.1",
            "$TTL soon",
            "$INCLUDE other.zone",
            "dropped TXT text",
            "$ORIGIN alt.",
            "\tIN DS 1 13  2 AB",
            "late 99999999999 NS ns",
        ],
    ),
]

ZONE_LINES = [
    (file_id, line_no, tld, may(day), line)
    for file_id, (tld, day, lines) in enumerate(_ZONE_FILES)
    for line_no, line in enumerate(lines, 1)
]

RANKING_LINES = [
    *(
        (may(20), line)
        for line in ("1,shop.xa", "8,flux.xa", "3,leaves.xa", "5,steady.xa")
    ),
    (may(22), "rank,domain"),
    *(
        (may(29), line)
        for line in (
            *(
                "2,shop.xa",
                "2,shop.xa",
                "9,www.Shop.xa.",
                " 4 ,\tflux.xa\r",
                "4,steady.xa",
                '007,"quoted.xa"',
            ),
            *(
                "4294967295,co.qm",
                "4294967296,big.xa",
                "0,zero.xa",
                "-1,minus.xa",
                "6,",
                "6",
                "6,a.xa,extra",
                "",
            ),
        )
    ),
]

REGISTRY_LINES = [
    *(
        ("north", "delegated", may(day), line)
        for day in (28, 29)
        for line in (
            "2|north|20260528|7|19700101|20260528|+0000",
            "north|*|ipv4|*|7|summary",
            "#north|QM|ipv4|10.8.0.0|256|20200101|allocated",
            f"north|QM|ipv4|10.0.1.0|768|20200101|allocated|holder-{day}",
            "north|QN|ipv4|10.20.0.1|14|20200230|assigned",
            "north||ipv4|255.255.255.255|1|00000000|assigned|last|extra",
            "north|QM|ipv4|255.255.255.255|2|20200101|assigned",
            "north|QM|ipv4|10.5.0.0|0|20200101|assigned",
            "north|QM|ipv4|10.05.0.0|256|20200101|assigned",
            "north|QM|ipv4|10.6.0.0|256||reserved",
            "north|QM|ipv6|2001:db8::|32|20200101|allocated",
        )
    ),
    (
        "isles",
        "delegated",
        may(28),
        "isles|QO|ipv4|0.0.0.0|4294967296|19990101|allocated|everything",
    ),
    ("isles", "delegated", may(29), "<html>Service unavailable</html>"),
    *(
        ("north", "whois", may(day), line)
        for day, line in [
            (
                28,
                whois(
                    "10.0.1.0",
                    "10.0.1.255",
                    netname="NEW",
                    country="QN",
                    last_modified="2024-01-01",
                ),
            ),
            (
                29,
                whois(
                    "10.0.1.0", "10.0.1.255", netname="OLD", last_modified="2023-01-01"
                ),
            ),
            (
                29,
                whois(
                    "10.0.0.0",
                    "10.31.255.255",
                    org=None,
                    last_modified="2023-02-30",
                    remarks=["extra"],
                ),
            ),
            (29, whois("10.0.1.4", "10.0.1.9", country="QM")),
            (29, whois("10.0.1.9", "10.0.1.4")),
            (29, whois("10.0.3.0", "10.0.3.256")),
            (29, whois("10.0.4.0", "10.0.4.255", org="cut")[:-3]),
            (29, whois("10.0.5.0", "10.0.5.255") + " trailing"),
            (29, f"[{whois('10.0.6.0', '10.0.6.255')}]"),
            (29, ""),
        ]
    ),
]

_RESOLUTION_FIELDS = {
    "resolved_ip4": 4026531841,
    "asn": 4200000000,
    "country": "QM",
    "dnssec_ad": True,
    "ttl": 60,
}

CT_CERTIFICATES = [
    *[
        certificate(
            1,
            at(28, 23, 59, 59),
            "*.Shop.xa.",
            "shop.xa",
            "shop.xa",
            "www.shop.xa",
            **_RESOLUTION_FIELDS,
        )
    ]
    * 2,
    certificate(1, at(29, 0), "www.shop.xa", "flux.xa", log="elm"),
    certificate(
        2, at(29), None, "", ".", "*.", "*.*.deep.shop.xa", "localhost", "co.qm"
    ),
    certificate(5, at(29)),
    (6, "oak", at(29), None),
    (7, "oak", at(29), [None]),
    certificate(9, at(-10), "flux.xa", "a.b.flux.xa", "toponly.xa"),
    certificate(
        2**40, at(27, 11, 50), "zorvelbank-login.xa", "www.zorvelbank-login.xa"
    ),
    certificate(2**40 + 1, at(27, 11, 49, 59), "zorvelbank-login.xa"),
    certificate(2**40 + 2, at(28, 12), "zorvelbank-login.xa", "login.zorvelbank.xa"),
    certificate(2**40 + 3, at(28, 12, 0, 1), "zorvelbank-login.xa", "qix.xb"),
    certificate(3, at(30), *(f"customer{n}.xa" for n in range(51)), log="elm"),
]

BAD_PAYLOADS = [
    *(
        None,
        "",
        "not json",
        "{}",
        payload("cut.xa", at(28))[:-1],
        payload("twice.xa", at(28)) * 2,
    ),
    *(payload("trailed.xa", at(28)) + suffix for suffix in ("] junk }", "]}")),
    *(
        payload(7, at(28)),
        payload(None, at(28)),
        payload("..", at(28)),
        payload("a.xa", at(28), "other"),
    ),
    *(
        payload("a.xa", time)
        for time in ("2026-02-30T00:00:00Z", "2026-05-28T24:00:00Z", "2026-05-28")
    ),
]

_MESSAGES = [
    (at(27, 14), payload("Zorvelbank-Login.xa.", at(27))),
    (at(27, 13), payload("zorvelbank-login.xa", at(27))),
    (at(29), payload("shop.xa", at(20))),
    (at(27), payload("www.shop.xa", at(27), "newly_registered_fqdn")),
    # Two pairs that a late event merges into one burst, and an event one second outside the burst window.
    *(
        (at(28), payload(f"deal{n}.xa", at(27, 23, minute)))
        for n, minute in enumerate((10, 20, 80, 90))
    ),
    (at(28), payload("deal9.xa", at(27, 23, 120, 1))),
    (at(28), payload("flux.xa", at(28), "zone_diff", "add")),
    (at(28), payload("flux.xa", at(28), "zone_diff", "remove")),
    (at(28), payload("gone.xa", at(28), "zone_diff", "remove")),
    (at(28), payload("back.xa", at(28), "zone_diff", "add")),
    *((at(28), text) for text in BAD_PAYLOADS),
    (at(29), payload("7deal.xb", at(27, 23, 50))),
    (at(29), payload("back.xa", at(27), "zone_diff", "remove")),
    (at(29), payload("flux.xa", at(28), "zone_diff", "add")),
    (at(20), payload("shop.xa", at(20))),
    (at(29), payload("büro.xa", at(29))),
    (at(29), payload("unset-clock.xa", "0001-01-01T00:00:00Z")),
    (at(29), payload("end-of-time.xa", "9999-12-31T23:59:59Z")),
]

ZONE_EVENTS = [(offset, *message) for offset, message in enumerate(_MESSAGES)]

RESOLVER_ANSWERS = [
    ("Shop.xa.", "A", "10.20.0.12", 60, at(29, 1)),
    ("shop.xa", "A", "10.20.0.12", None, at(29, 2)),
    ("shop.xa", "A", "10.20.0.12", 30, at(29, 2)),
    ("shop.xa", "A", "10.20.0.10", 30, at(28, 23, 59, 59)),
    ("shop.xa", "NS", "NS1.host.co.qm.", 30, at(29)),
    ("shop.xa", "NS", "ns3.host.co.qm", 30, at(29)),
    ("shop.xa", "TXT", "Keeps Case.", 30, at(29)),
    ("shop.xa", "MX", ".", 30, at(29)),
    ("shop.xa", "a", "10.0.0.9", 30, at(29)),
    ("toponly.xa", "MX", "other.example", 30, at(29)),
    ("flux.xa", "A", "not an address", 30, at(29)),
    ("ns1.host.co.qm", "A", "10.0.1.7", 30, at(29)),
    ("ns1.host.co.qm", "AAAA", "2001:db8::53", 30, at(29)),
    (None, "A", "10.0.0.9", 30, at(30)),
    ("flux.xa", "A", None, 30, at(30)),
]

PTR_ANSWERS = [
    ("10.20.0.10", "parking.example.", 64500, "QM", at(20)),
    ("10.20.0.10", "a.example", None, None, at(29, 1)),
    ("10.20.0.10", "SHOP.xa.", None, None, at(29, 1)),
    ("10.20.0.10", None, 64500, "QM", at(29, 2)),
    ("10.20.0.11", "later.example", 1, "QM", at(27)),
    ("10.20.0.12", "localhost", 1, "QM", at(29, 0)),
    ("10.0.1.7", "yesterday.example", 1, "QM", at(28, 23, 59, 59)),
    ("10.0.0.3", ".", 1, "QM", at(29)),
    *(
        (ip, "bad.example", 1, "QM", at(29))
        for ip in (None, "", "10.0.0.01", " 10.0.0.1", "2001:db8::1")
    ),
]

_VERDICTS = [
    ("Zorvelbank-Login.xa", "abusive", 20),
    ("zorvelbank-login.xa", "benign", 28),
    ("series3.xa", "abusive", 26),
    ("series3.xa", "abusive", 26),
    ("unknown.xa", "abusive", 27),
    ("shop.xa", "benign", 20),
    ("toponly.xa", "benign", 29),
    ("flux.xa", "unsure", 20),
    ("flux.xa", None, 20),
    (None, "abusive", 20),
]

SUFFIX_RULES = [
    "xa",
    "qm",
    "co.qm",
    "gov.qm",
    "ac.qm",
    "school.ac.qm",
    "*.qn",
    "!city.qn",
]

BRAND_TERMS = [
    ("Zorvel", "ZorvelBank", "banking", "Zorvelbank.xa"),
    ("Zorvel", "zorvelbank", "banking", None),
    ("Zorvel", "zorvel", "banking", None),
    ("Velbank", "velbank", "banking", None),
    ("Qix", "qix", "retail", "qix.xb"),
    ("Ix", "ix", "retail", None),
    ("Blank", "", None, None),
]

TABLES = {
    "dns_measurements": DNS_MEASUREMENTS,
    "apex_list_lines": APEX_LIST_LINES,
    "zone_lines": ZONE_LINES,
    "ranking_lines": RANKING_LINES,
    "registry_lines": REGISTRY_LINES,
    "ct_certificates": CT_CERTIFICATES,
    "zone_events": ZONE_EVENTS,
    "resolver_answers": RESOLVER_ANSWERS,
    "ptr_answers": PTR_ANSWERS,
    "domain_verdicts": [
        (n, name, verdict, "analyst", at(day))
        for n, (name, verdict, day) in enumerate(_VERDICTS)
    ],
    "public_suffixes": [(rule,) for rule in SUFFIX_RULES],
    "brand_terms": BRAND_TERMS,
}
