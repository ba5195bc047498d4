"""Device attributes of a user-agent string.

Every attribute is found by looking for names in the agent, in a fixed order and without
regard to case; the first name that occurs decides, and an agent with none is ``Unknown``.
A version is the token that follows a name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "Unknown"

# Labels in the order in which they are tried, each with the texts that stand for it.
BROWSER_NAMES = [
    ("Konqueror", ["konqueror"]),
    ("Chrome", ["chrome"]),
    ("Safari", ["safari"]),
    ("Opera", ["opera"]),
    ("PS3", ["playstation 3"]),
    ("PSP", ["playstation portable"]),
    ("Firefox", ["firefox"]),
    ("Lotus", ["lotus-notes", "lotus notes"]),
    ("Netscape", ["netscape"]),
    ("Seamonkey", ["seamonkey"]),
    ("Thunderbird", ["thunderbird"]),
    ("Outlook", ["microsoft outlook", "microsoft-outlook"]),
    ("Evolution", ["evolution"]),
    ("IEMobile", ["iemobile", "windows phone"]),
    ("MSIE", ["msie"]),
    ("Blackberry", ["blackberry"]),
    ("Gabble", ["gabble"]),
    ("Yammer Desktop", ["adobeair"]),
    ("Yammer Mobile", ["yammer "]),
    ("Apache HTTP Client", ["apache-httpclient"]),
]
ENGINE_NAMES = [
    ("Webkit", ["webkit"]),
    ("KHTML", ["khtml"]),
    ("Konqueror", ["konqueror"]),
    ("Chrome", ["chrome"]),
    ("Presto", ["presto"]),
    ("Gecko", ["gecko"]),
    (UNKNOWN, ["opera"]),
    ("MSIE", ["msie"]),
    ("MIDP", ["midp"]),
]
PLATFORM_NAMES = [
    ("Windows Phone", ["windows phone", "windows ce", "windows mobile"]),
    ("Windows", ["windows"]),
    ("Mac", ["macintosh", "darwin"]),
    ("Android", ["android"]),
    ("Blackberry", ["blackberry"]),
    ("Linux", ["linux"]),
    ("Wii", ["wii"]),
    ("Playstation", ["playstation"]),
    ("iPad", ["ipad"]),
    ("iPod", ["ipod"]),
    ("iPhone", ["iphone"]),
    ("Symbian", ["symbian"]),
    ("Java", ["java"]),
]
MOBILE_PLATFORMS = ["Android", "Blackberry", "iPad", "iPod", "iPhone", "Symbian", "Windows Phone"]
MOBILE_BROWSERS = ["PSP"]

# Browsers whose version follows another text than their name.
VERSION_FOLLOWS = {"Safari": ["version"], "PS3": ["playstation 3;"], "PSP": ["playstation portable);"], "Yammer Mobile": ["yammer"]}


def _has(agent: Column, texts: list[str]) -> Column:
    found = F.lower(agent).contains(texts[0])
    for text in texts[1:]:
        found = found | F.lower(agent).contains(text)
    return found


def first_named(agent: Column, names: list[tuple[str, list[str]]]) -> Column:
    """Label of the first entry one of whose texts occurs in ``agent``; else ``Unknown``."""
    labels = [F.when(_has(agent, texts), F.lit(label)) for label, texts in names]
    return F.coalesce(*labels, F.lit(UNKNOWN))


def token_after(agent: Column, texts: list[str], between: str = "[/ -]") -> Column:
    """The version that follows the first of ``texts`` to have one, else null.

    A slash, space or dash stands between name and version, after the model number if the
    name has one.
    """
    tokens = [F.regexp_extract(agent, rf"(?i)\Q{text}\E\d*{between}([\w.-]+)", 1) for text in texts]
    return F.coalesce(*[F.nullif(token, F.lit("")) for token in tokens])


def _versions(agent: Column, label: Column, names: list[tuple[str, list[str]]]) -> Column:
    """The version that belongs to each row's label."""
    # A number that a space parts from BlackBerry is the model.
    known = [F.when(label == name, token_after(agent, VERSION_FOLLOWS.get(name, texts), "/" if name == "Blackberry" else "[/ -]"))
             for name, texts in names if name != UNKNOWN]
    return F.coalesce(*known)


def os_label(agent: Column) -> Column:
    """Operating system. Apple's carry the first two parts of their version, Adobe Air and Java all of it."""

    def release(after: str) -> Column:
        found = F.regexp_extract(agent, rf"(?i){after} (\d+[._]\d+)", 1)
        return F.nullif(F.translate(found, "_", "."), F.lit(""))

    def named(label: str, *texts: str) -> Column:
        return F.when(_has(agent, list(texts)), F.lit(label))

    def apple(label: str, *devices: str) -> Column:
        return F.when(_has(agent, list(devices)), F.concat(F.lit(label), release("os")))

    return F.coalesce(
        F.concat(F.lit("Adobe Air "), token_after(agent, ["adobeair"])),
        named("Windows Phone", "windows phone", "windows ce", "windows mobile"),
        named("Windows Vista", "windows nt 6.0"),
        named("Windows 7", "windows nt 6."),
        named("Windows 2003", "windows nt 5.2"),
        named("Windows XP", "windows nt 5.1"),
        named("Windows 2000", "windows nt 5.0"),
        named("Windows", "windows"),
        F.concat(F.lit("OS X "), release("os x")),
        named("Linux", "linux"),
        named("Wii", "wii"),
        named("Playstation 3", "playstation 3"),
        named("Playstation Portable", "playstation portable"),
        # Apps name the device first and then the system.
        apple("iPhone OS ", "ipod touch; iphone", "ipad; iphone", "iphone; iphone"),
        apple("iPad OS ", "(ipad"),
        apple("iPhone OS ", "(iphone"),
        named("Darwin", "darwin/"),
        F.concat(F.lit("Java "), F.nullif(F.regexp_extract(agent, r"(?i)java ([\w.-]+)", 1), F.lit(""))),
        named("Symbian OS", "symbian"),
        named("BlackBerry OS", "blackberry"),
        F.lit(UNKNOWN),
    )


def is_mobile(platform: Column, browser: Column) -> Column:
    return platform.isin(MOBILE_PLATFORMS) | browser.isin(MOBILE_BROWSERS)


def with_device_columns(df: DataFrame, agent_col: str) -> DataFrame:
    """Add the seven device attributes of ``agent_col``; a null agent is ``Unknown`` throughout."""
    agent = F.col(agent_col)
    labelled = df.withColumns({
        "os": os_label(agent), "browser": first_named(agent, BROWSER_NAMES), "engine": first_named(agent, ENGINE_NAMES),
        "platform": first_named(agent, PLATFORM_NAMES)})
    return labelled.select(
        *df.columns, "os", "browser", _versions(agent, F.col("browser"), BROWSER_NAMES).alias("browser_version"),
        "engine", _versions(agent, F.col("engine"), ENGINE_NAMES).alias("engine_version"),
        "platform", is_mobile(F.col("platform"), F.col("browser")).alias("mobile"))
