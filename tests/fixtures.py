"""Small input tables built by the tests (all rows are made up for the tests)."""

from __future__ import annotations

USERS = [
    "ada\t31\tCA",
    "bo\t45\tNY",
    "cy\t28\tca",
    "dee\t52\tCA",
    "dee\t19\tTX",
    "eli\t60\tWA",
]

LOGS = [
    "ada\tlogin\t192.0.2.1",
    "ada\tlogout\t192.0.2.1",
    "bo\tlogin\t192.0.2.2",
    "cy\tpost\t192.0.2.3",
    "cy\tpost\t192.0.2.3",
    "dee\tlogin\t192.0.2.4",
    "zed\tlogin\t192.0.2.9",
]

PEOPLE = [
    (1, "Zoe", "Smith"),
    (2, "Al", "Smith"),
    (3, "Bea", "Jones"),
    (4, "Al", "Smith"),
    (5, "Cy", "smith"),
    (6, "Dee", "Lee"),
]


def lines_df(spark, lines, file="f.txt"):
    return spark.createDataFrame(
        [(file, i + 1, line) for i, line in enumerate(lines)], "file STRING, line_no BIGINT, line STRING"
    )


def users_df(spark):
    from logmill.sources.records import parse_user_lines

    return parse_user_lines(lines_df(spark, USERS, "users.txt"))[0]


def logs_df(spark):
    from logmill.sources.records import parse_activity_lines

    return parse_activity_lines(lines_df(spark, LOGS, "logs.txt"))[0]
