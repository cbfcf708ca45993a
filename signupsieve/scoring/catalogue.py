"""The rule catalogue: the single source of truth for scores, signatures, flags and rule reports."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Rule:
    """A SQL predicate on a compact row with features, and the points added when it matches.

    To use a detail column in a rule, such as the app version, move it to its stage's rule inputs.
    ``tag_prefix`` is prepended to the name in the tagged signature ``risk_rules_triggered``.
    """

    name: str
    weight: int
    condition: str
    tag_prefix: str = "rule_"

    @property
    def flag(self) -> str:
        """Name of the rule's 0/1 output column."""
        return f"rule_{self.name}"

    @property
    def tag(self) -> str:
        """The rule's label in the tagged signature."""
        return self.tag_prefix + self.name


# Maps each curated list to the column it is matched against. Conditions use in_<list name>.
LISTED_COLUMNS = {
    "risky_zip": "zip",
    "risky_email_nums": "email_nums",
    "risky_first_name": "first_name",
    "low_risk_state": "state_name",
    "hour_state": "state_name",
}

# UTC hours when sign-ups are high risk (RISKY_HOURS), or usually legitimate if they look human
# (HUMAN_HOURS) or come from a state in the hour_state list (STATE_HOURS).
RISKY_HOURS = (0, 17, 18, 19, 20, 21, 22, 23)
HUMAN_HOURS = (0, 2, 4, 5, 6, 8, 11, 12, 14, 15, 17, 19, 20, 21)
STATE_HOURS = (4, 5, 6, 7, 9, 10, 11, 12, 13, 14, 16, 23)
SHARED_DEVICE_THRESHOLD = 15

_UNUSUAL_ORIGIN = (
    "startswith(lower(origin), 'web') OR lower(origin) IN ('ipod', 'ipad', 'unknown')"
)
_HUMAN_IN_USUAL_HOUR = f"bot_score_bucket > 60 AND registration_hour IN {HUMAN_HOURS}"
_STATE_IN_USUAL_HOUR = f"in_hour_state AND registration_hour IN {STATE_HOURS}"

# A rule's 1-based position in this list is both its number and its slot in the signature.
RULES = (
    Rule("prev_blocked_email_handle", 200, "prev_blocked_email_handle = 1"),
    Rule("uncommon_domain", 10, "uncommon_domain = 1"),
    Rule("disposable_domain", 100, "disposable_domain = 1"),
    Rule("bot_score_bucket", -25, "bot_score_bucket > 90"),
    Rule("is_emulator", 25, "is_emulator = 1"),
    Rule("origin", 50, _UNUSUAL_ORIGIN),
    Rule("likely_invalid_email", 100, "likely_invalid_email = 1"),
    Rule("zip", 100, "in_risky_zip"),
    Rule("signup_method", 10, "signup_method = 'email'"),
    Rule("registration_hour", 10, f"registration_hour IN {RISKY_HOURS}"),
    Rule("email_nums", 100, "in_risky_email_nums"),
    Rule("count_email_nums", 200, "count_email_nums > 5"),
    Rule("state_name", -50, "in_low_risk_state"),
    Rule("emails_are_bouncing", 200, "emails_are_bouncing = 1"),
    Rule("is_fraud_device_id", 200, "is_fraud_device_id = 1"),
    Rule("is_fraud_ip_address", 200, "is_fraud_ip_address = 1"),
    Rule("fraud_ip_reg_hour", -200, _HUMAN_IN_USUAL_HOUR),
    Rule("state_name_reg_hour", -200, _STATE_IN_USUAL_HOUR),
    Rule(
        "origin_fraud_ip", -50, "lower(origin) = 'iphone' AND is_fraud_ip_address = 0"
    ),
    Rule("risky_first_name", 50, "in_risky_first_name"),
    Rule(
        "fraud_dev_bot_reg_hr",
        100,
        f"is_fraud_device_id = 1 AND {_HUMAN_IN_USUAL_HOUR}",
        "",
    ),
    Rule(
        "device_linked_ge_15_accts",
        200,
        f"count_accounts >= {SHARED_DEVICE_THRESHOLD}",
        "",
    ),
)
RULES_BY_NAME = {rule.name: rule for rule in RULES}

# Evaluated on the signature of the other rules. It has a tag and a flag, but no weight or number.
COMBO_RULE = Rule("low_risk_rules_triggered", 0, "in_low_risk_combo")
_COMBO_INDEX = RULES.index(RULES_BY_NAME["risky_first_name"])
FLAGGED_RULES = (*RULES[:_COMBO_INDEX], COMBO_RULE, *RULES[_COMBO_INDEX:])
RULE_FLAGS = tuple(rule.flag for rule in FLAGGED_RULES)

# Each rule's bit in the triggered-rules bitmask, a signed 64-bit integer that fits 63 rules.
RULE_BITS = {rule: 1 << index for index, rule in enumerate((*RULES, COMBO_RULE))}
