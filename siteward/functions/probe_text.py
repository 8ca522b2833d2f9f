"""Column expressions that read captured membership-API responses.

A capture is the response body, a newline, then a trailer line
``<status> https://host/direct/site/<site_id>/memberships.json``.  The status stays text,
because ``000`` (no response at all) is meaningful.

An unknown login appears in error text in one of two forms, tried in this order over the
whole response:

* ``eid=id=`` followed by the longest run of login characters;
* ``id (`` followed by a run of login characters plus ``]`` and ``&``, up to the last ``)``
  the run allows.

Login characters are letters, digits, ``_``, ``.``, ``'``, ``;``, ``:``, ``(``, ``)`` and the
ASCII range from ``,`` to ``@`` (which covers ``-``, ``/``, digits, ``=`` and ``@`` but not
``+``, so ``eid=id=a+b`` names ``a``).  A trailing ``::site...`` is cut off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Trailer line: three-digit status, whitespace, a URL ending in /site/<id>/memberships.json.
STATUS_LINE = r"^(\d{3})\s+http.*/site/(.+)/memberships\.json$"
# Characters of a login: letters, digits and "_"; quotes and parentheses; and all from "," to "@",
# which has the remaining punctuation.
LOGIN_CHARACTERS = r"\w'(),-@"
LOGIN_AFTER_EID = rf"eid=id=([{LOGIN_CHARACTERS}]+)"
LOGIN_IN_PARENS = rf"id \(([{LOGIN_CHARACTERS}&\]]+)\)"
# Site context sometimes glued to the login.
SITE_SUFFIX = r"::site.*$"

OK = "ok"
UNKNOWN_SITE = "unknown site"
UNKNOWN_USER = "unknown user"
UNKNOWN_ERROR = "unknown error"


def _nonempty(col: Column) -> Column:
    return F.when(col != F.lit(""), col)


def last_line(response: Column) -> Column:
    return F.substring_index(response, "\n", -1)


def probe_status(response: Column) -> Column:
    """The three status digits of the trailer line, or NULL when the line has another form."""
    return _nonempty(F.regexp_extract(last_line(response), STATUS_LINE, 1))


def probe_site_id(response: Column) -> Column:
    """The site id between the last ``/site/`` and ``/memberships.json`` of the trailer line."""
    return _nonempty(F.regexp_extract(last_line(response), STATUS_LINE, 2))


def unknown_login(response: Column) -> Column:
    """The unknown login named in the response, or NULL."""
    found = F.coalesce(
        _nonempty(F.regexp_extract(response, LOGIN_AFTER_EID, 1)),
        _nonempty(F.regexp_extract(response, LOGIN_IN_PARENS, 1)),
    )
    return _nonempty(F.regexp_replace(found, SITE_SUFFIX, ""))


def probe_outcome(status: Column, login: Column) -> Column:
    """First rule wins: 200 ok, 501 unknown site, a login means unknown user, else unknown error."""
    return (
        F.when(status == F.lit("200"), F.lit(OK))
        .when(status == F.lit("501"), F.lit(UNKNOWN_SITE))
        .when(login.isNotNull(), F.lit(UNKNOWN_USER))
        .otherwise(F.lit(UNKNOWN_ERROR))
    )
