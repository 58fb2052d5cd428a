"""The line parser agrees with a plain statement of the rules on generated odd lines."""

from __future__ import annotations

import re

from fixtures import lines_df
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from logmill.sources.records import parse_activity_lines, parse_user_lines

# Whitespace as stated for the record files, and characters that look like it but are not.
WHITESPACE = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2008\u2009\u200a\u205f\u3000"
LOOKALIKES = "\u00a0\u2007\u202f\u2028\u2029\u0085"
TOKEN_RE = re.compile(f"[^{re.escape(WHITESPACE)}]+")

# Made-up line pieces for the test: names, signed and padded numbers, full-width digits.
pieces = st.sampled_from(
    ["ada", "Öberg", "sync_agent", "007", "+45", "-3", "x", "1.5", "NaN", "2147483647", "2147483648",
     "-2147483648", "１２", "CA", "ca", "#", "192.0.2.1", "", "a\u00a0b"]
)
separators = st.text(alphabet=WHITESPACE + LOOKALIKES, min_size=0, max_size=3)
lines = st.lists(st.tuples(separators, pieces), min_size=0, max_size=6).map(
    lambda parts: "".join(sep + piece for sep, piece in parts)
)


def expected_user(line: str):
    t = TOKEN_RE.findall(line)
    if len(t) < 3 or not re.fullmatch(r"[+-]?[0-9]+", t[1], flags=re.ASCII):
        return None
    age = int(t[1])
    if not -(2**31) <= age < 2**31:
        return None
    return (t[0], age, t[2])


def expected_activity(line: str):
    t = TOKEN_RE.findall(line)
    return (t[0], t[1], t[2]) if len(t) >= 3 else None


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(lines, min_size=1, max_size=200))
def test_parser_agrees_with_the_rules(spark, generated):
    df = lines_df(spark, generated)
    users = {r.line_no: (r.name, r.age, r.state) for r in parse_user_lines(df)[0].collect()}
    logs = {r.line_no: (r.name, r.event, r.ip_address) for r in parse_activity_lines(df)[0].collect()}
    for i, line in enumerate(generated, 1):
        assert users.get(i) == expected_user(line), repr(line)
        assert logs.get(i) == expected_activity(line), repr(line)
