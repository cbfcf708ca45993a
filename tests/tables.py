"""Builders for small test source directories. All names, addresses and IDs are synthetic."""

import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_TEXT = pa.string()
_ID = pa.int64()
_TIME = pa.timestamp("us", "UTC")


def _string_fields(names):
    return dict.fromkeys(names.split(), _TEXT)


def _event_schema(header_fields, columns):
    return pa.schema(
        {
            "header": pa.struct({"user_id": _ID, **header_fields}),
            "event_timestamp": _TIME,
            **columns,
        }
    )


SCHEMAS = {
    "registrations": _event_schema(
        {
            **_string_fields("user_agent origin ip_address"),
            "firewall_bot_score": _ID,
            "device_id": _TEXT,
        },
        {**_string_fields("first_name signup_method"), "email_verified": pa.bool_()}
        | _string_fields("username email"),
    ),
    "logins": _event_schema(
        _string_fields("ip_address"),
        _string_fields("login_source action ou_captcha_session_id")
        | {"device_is_blacklisted": pa.bool_()},
    ),
    "profile_pics": _event_schema({}, {}),
    "softblocks": _event_schema({}, _string_fields("user_softblock_change_type")),
    "flags": _event_schema({}, _string_fields("flag_type change_type")),
    "active_metrics": pa.schema(
        {
            **_string_fields("user_id metric_name"),
            "activity_date_pacific_time": pa.date32(),
        }
    ),
    "user_zip": pa.schema(_string_fields("user_id geoid10")),
    "zip_state": pa.schema(_string_fields("zip state_name")),
    "domain_list": pa.schema(_string_fields("domain")),
    "rule_lists": pa.schema(_string_fields("list_name entry")),
    "ip_blocklist": pa.schema(_string_fields("network feed")),
    "documents": pa.schema({"doc_id": _ID, "text": _TEXT}),
}


def at(when):
    """Parse an ISO string as a UTC datetime; return any other value unchanged."""
    if isinstance(when, str):
        return datetime.fromisoformat(when).replace(tzinfo=timezone.utc)
    return when


def make_event(user_id, when, **fields):
    """Build an event row with the header fields flattened to the top level."""
    return {"user_id": user_id, "event_timestamp": at(when), **fields}


def make_registration(user_id, when="2024-01-10 03:00", **overrides):
    """Build a registration event whose default values trigger no rules."""
    defaults = {
        "user_agent": "MarketApp/7.1.0 (build: 70100; Phone K4; Android 12; en_US)",
        "origin": "android",
        "ip_address": f"2001:db8::{user_id}",
        "firewall_bot_score": 30,
        "device_id": f"device-{user_id}",
        "first_name": "Tala",
        "signup_method": "social",
        "email_verified": True,
        "username": "tala.mertal@mail.example",
        "email": "contact@mail.example",
    }
    return make_event(user_id, when, **defaults | overrides)


def make_softblock(user_id, when="2024-01-20 00:00", change_type="softblocked"):
    return make_event(user_id, when, user_softblock_change_type=change_type)


def make_login(user_id, when, **overrides):
    return make_event(user_id, when, **{"action": "login"} | overrides)


def make_activity(user_id, day=date(2023, 10, 1), metric="Active User"):
    return {
        "user_id": str(user_id),
        "metric_name": metric,
        "activity_date_pacific_time": day,
    }


def make_rule_lists(**lists):
    """Build ``rule_lists`` rows from keyword arguments mapping list names to entries."""
    return [
        {"list_name": name, "entry": entry} for name in lists for entry in lists[name]
    ]


def add_file(data_dir, table_name, rows):
    """Append rows to a source table as a new Parquet part file."""
    schema = SCHEMAS[table_name]
    if "header" in schema.names:
        header_fields = [field.name for field in schema.field("header").type]
        rows = [
            {"header": {field: row.get(field) for field in header_fields}} | row
            for row in rows
        ]
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    pq.write_table(
        pa.Table.from_pylist(rows, schema), table_dir / f"part-{part_number}.parquet"
    )


def write_sources(data_dir, files=1, **tables):
    """Write all source tables. Omitted tables are empty, but registered users default to active."""
    user_ids = {row["user_id"] for row in tables.get("registrations", ())}
    tables.setdefault(
        "active_metrics", [make_activity(user_id) for user_id in user_ids]
    )
    for table_name in SCHEMAS:
        for offset in range(files):
            add_file(data_dir, table_name, tables.get(table_name, [])[offset::files])
    return str(data_dir)


# Deliberately malformed synthetic values.
_USER_AGENTS = [
    None,
    "",
    "MarketApp/",
    "MarketApp/7.0 (build: 7; iPhone12,1; iOS 14.6; en_US)",
    "MarketApp/7.0 (build: 7; iPhone; ; )",
    "MarketApp/6 (build: 6; Blue\nStacks; Android 9 MarketApp/5 (build: 5; x; y z; de)",
    "Mozilla/5.0 (Android😀Studio)",
    "android  studio; build: ",
]
_IP_ADDRESSES = [
    None,
    "",
    " ",
    "nan",
    "NaN",
    "0.0.0.0",
    "10.1.2.3\n",
    "010.001.2.3",
    "10.1.2.256",
]
_HANDLES = [
    "",
    "jo",
    "tala.mertal",
    "Tala.Mertal",
    "tala.mertel",
    "tala.mrtal",
    "atla.mertal",
]
_HANDLES += [
    "xkqzvwpt3",
    "xkqzvwpt33",
    "a+b12",
    "é9",
    "u.76x56",
    "user123456",
    "ab" * 40 + "7",
]
_DOMAINS = ["mail.example"] * 3 + [
    "drop.invalid",
    "firm.co",
    "Mail.Example ",
    "other.test",
    "",
]
_DOMAINS += [
    "a@b.test",
    ".x",
    "mail.example\nmore",
    "\n@firm.co",
    "MÜLL.example",
    "nodot",
]
_EDGE_CASE_NAMES = [
    None,
    "",
    "Tala",
    "Tala Mertal",
    "O'Neil",
    "${env:HOME}",
    "back\\slash",
    "Zoë",
    "😀",
]


def generate_edge_case_tables(seed=0, n_signups=450):
    """Generate source tables with a high density of edge cases.

    Registrations are skewed towards one device, one IP address, one user and one duplicated row.
    Timestamps include ties and fall on hour, day and window boundaries. Any value may be null.
    """
    rng = random.Random(seed)
    choice = rng.choice
    user_ids = [-3, 0, 2**63 - 1, *range(5_000_000_000, 5_000_000_000 + n_signups // 3)]
    hot_user_id = user_ids[5]
    days = [
        at("2024-01-31") - timedelta(days=n)
        for n in (0, 1, 1, 2, 9, 16, 30, 37, 61, 90, 91)
    ]
    days += [at("2022-12-25")]

    def random_user_id():
        return choice([None] + [hot_user_id] * 6 + rng.sample(user_ids, 23))

    def random_timestamp():
        base_time = choice(days) + timedelta(
            hours=choice([-1, 0, 0, 1, 4, 4, 12, 17, 23])
        )
        minutes = timedelta(minutes=choice([0, 0, 0, 15, rng.randrange(60)]))
        return choice(
            [None]
            + [base_time + minutes + timedelta(microseconds=choice([-1, 0, 0, 1]))] * 29
        )

    def random_ip_address():
        return choice(
            [
                "10.1.2.3",
                choice(_IP_ADDRESSES),
                f"10.1.{choice([2, 3])}.{rng.randrange(90)}",
            ]
        )

    def random_device_id():
        return choice(
            ["0" * 16] * 4 + [None, ""] + [f"d{rng.randrange(n_signups // 2)}"] * 6
        )

    def random_email(user_id):
        max_handles = 3 if user_id == hot_user_id else None
        return choice(
            [None]
            + [f"{choice(_HANDLES[:max_handles])}@{choice(_DOMAINS)}"] * 14
            + ["no-at-sign"]
        )

    def random_id_string(user_id):
        variants = [
            f" {user_id} ",
            f"+00{user_id}",
            f"{user_id}.0",
            f"\t{user_id}",
            f"{user_id}" * 3,
        ]
        return choice([str(user_id)] * 14 + variants + ["", None])

    def random_registration():
        user_id = random_user_id()
        username = random_email(user_id)
        return make_event(
            user_id,
            random_timestamp(),
            user_agent=choice(_USER_AGENTS),
            origin=choice(
                [
                    None,
                    "iPhone",
                    "iphone",
                    "android",
                    "WEB_mobile",
                    "web_desktop",
                    "iPad",
                ]
            ),
            ip_address=random_ip_address(),
            firewall_bot_score=choice([None, -7, 0, 5, 6, 60, 61, 90, 91, 95, 96, 255]),
            device_id=random_device_id(),
            first_name=choice(_EDGE_CASE_NAMES),
            signup_method=choice(["email", "email", "Email", "phone", None]),
            email_verified=choice([True, False, None]),
            username=username,
            email=choice([username] * 4 + [random_email(user_id)]),
        )

    registrations = [random_registration() for _ in range(n_signups)] + [
        make_registration(user_ids[7])
    ] * (n_signups // 3)
    registrations += [
        make_event(None, random_timestamp(), header=None) for _ in range(3)
    ]
    softblock_user_ids = [hot_user_id, None, *rng.sample(user_ids, len(user_ids) // 5)]
    softblock_types = (
        ["softblocked"] * 3 + ["unsoftblocked"] * 2 + ["Softblocked", None]
    )
    flag_types = [
        "restrict_all_access_phone_verify",
        "emails_are_bouncing",
        "bouncing_email",
        None,
    ]
    active_days = [date(2023, 1, day) for day in (21, 29, 30, 31)] + [
        date(2023, 9, 1),
        None,
    ]
    active_days += [
        date(2022, 11, 2),
        date(2024, 1, 30),
        date(2024, 1, 31),
        date(2024, 3, 1),
    ]
    networks = [
        "0.0.0.0/0",
        "10.0.0.0/8",
        "10.1.2.77/24",
        "10.1.2.0/24",
        "10.1.2.3",
        "10.1.2.3/32",
    ]
    networks += ["010.1.3.0/026", "10.1.3.0/26", "10.1.0.0/09"]
    networks += ["10.1.2.3/33", "10.1.2.3/", " ", None]
    postal_codes = ["01001", "20002", "30003", "1001", None]
    domains = [
        "mail.example",
        "drop.invalid",
        "firm.co",
        " OTHER.test",
        "a@b.test",
        "",
        None,
    ]
    tables = {
        "registrations": registrations,
        "logins": [
            make_login(
                choice([hot_user_id, random_user_id(), random_user_id()]),
                random_timestamp(),
                action=choice(["login"] * 4 + ["LOGIN", "logout", None]),
                ip_address=random_ip_address(),
                login_source=choice(["password", None]),
                device_is_blacklisted=choice([True, False, None]),
                ou_captcha_session_id=choice([None, None, "", "made-up-session"]),
            )
            for _ in range(2 * n_signups)
        ],
        "profile_pics": [
            make_event(
                row["user_id"], choice([row["event_timestamp"], random_timestamp()])
            )
            for row in rng.sample(registrations, n_signups // 2)
        ],
        "softblocks": [
            make_softblock(
                choice([hot_user_id, choice(softblock_user_ids)]),
                random_timestamp(),
                choice(softblock_types),
            )
            for _ in range(n_signups // 3)
        ],
        "flags": [
            make_event(
                random_user_id(),
                random_timestamp(),
                flag_type=flag_type,
                change_type=choice(["Added", "added ", "removed"]),
            )
            for flag_type in flag_types * (n_signups // 25)
        ],
        "active_metrics": [
            make_activity(
                0,
                choice(active_days),
                choice(["Active User"] * 6 + ["active user", None]),
            )
            | {"user_id": random_id_string(user_id)}
            for user_id in user_ids * 3
        ]
        + [make_activity(hot_user_id), make_activity(user_ids[7])],
        "user_zip": [
            {
                "user_id": random_id_string(choice(user_ids)),
                "geoid10": choice(postal_codes),
            }
            for _ in user_ids
        ],
        "zip_state": [
            {"zip": code, "state_name": state}
            for code, state in [
                ("01001", "AA"),
                ("20002", "BB"),
                ("20002", "CC"),
                ("30003", None),
            ]
            + [(None, "DD")]
        ],
        "domain_list": [{"domain": name} for name in domains],
        "rule_lists": make_rule_lists(
            common_domain=["mail.example"],
            disposable_domain=["drop.invalid", "müll.example"],
            risky_zip=["30003", "1001"],
            risky_email_nums=["76,56", "3"],
            risky_first_name=["O'Neil", "${env:HOME}", "back\\slash", "😀"],
            low_risk_state=["AA", "BB"],
            hour_state=["BB", "CC"],
            low_risk_combo=["," * 16, "," * 22, "never,seen,"],
        ),
        "ip_blocklist": [
            {"network": network, "feed": choice(["first", "second", None])}
            for network in networks * 2
        ],
        "documents": [
            {"doc_id": doc_id, "text": text}
            for doc_id, text in enumerate(
                [
                    None,
                    "",
                    " ",
                    "\n",
                    "😀" * 79,
                    "Zoë's 3½ naïve\ncafés_" * 30,
                    "\x00 jo",
                ]
                + ["tala met a mertal user. u.76 ab Jo, tala"] * 2
                + ["ab" * 22 + "c" * padding for padding in (0, 1, 26, 27, 35, 36)]
            )
        ],
    }
    for table_name, rows in tables.items():
        if table_name != "documents":
            rows += rng.sample(rows, len(rows) // 10 + 1)
        rng.shuffle(rows)
    return tables
