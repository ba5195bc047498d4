"""Device attributes: expected labels and versions stated by hand for real and made-up agents."""

from __future__ import annotations

import os

import pytest

from kestrel.functions import devices as DV
from kestrel.plans import devices as P

# agent -> os, browser, browser version, engine, engine version, platform, mobile
EXPECTED = {
    "Mozilla/5.0 (Windows NT 6.1; Win64; x64) AppleWebKit/537.36 (KHTML, like Gecko) Chrome/66.0.3359.139 Safari/537.36":
        ("Windows 7", "Chrome", "66.0.3359.139", "Webkit", "537.36", "Windows", False),
    "Mozilla/5.0 (Windows NT 10.0; Win64; x64) AppleWebKit/537.36 (KHTML, like Gecko) Chrome/71.0.3578.98 Safari/537.36":
        ("Windows", "Chrome", "71.0.3578.98", "Webkit", "537.36", "Windows", False),
    "Mozilla/5.0 (Windows NT 6.0) AppleWebKit/535.1 (KHTML, like Gecko) Chrome/13.0.782.112 Safari/535.1":
        ("Windows Vista", "Chrome", "13.0.782.112", "Webkit", "535.1", "Windows", False),
    "Mozilla/4.0 (compatible; MSIE 8.0; Windows NT 5.1; Trident/4.0)": ("Windows XP", "MSIE", "8.0", "MSIE", "8.0", "Windows", False),
    "Mozilla/4.0 (compatible; MSIE 6.0; Windows NT 5.0)": ("Windows 2000", "MSIE", "6.0", "MSIE", "6.0", "Windows", False),
    "Mozilla/5.0 (Windows NT 5.2; rv:52.0) Gecko/20100101 Firefox/52.0": ("Windows 2003", "Firefox", "52.0", "Gecko", "20100101", "Windows", False),
    "Mozilla/5.0 (Macintosh; Intel Mac OS X 10_13_4) AppleWebKit/605.1.15 (KHTML, like Gecko) Version/11.1 Safari/605.1.15":
        ("OS X 10.13", "Safari", "11.1", "Webkit", "605.1.15", "Mac", False),
    "Mozilla/5.0 (X11; Linux x86_64; rv:60.0) Gecko/20100101 Firefox/60.0": ("Linux", "Firefox", "60.0", "Gecko", "20100101", "Linux", False),
    "Mozilla/5.0 (Linux; Android 7.1.1; QR-5 Build/NMF26F) AppleWebKit/537.36 (KHTML, like Gecko) Chrome/68.0.3440.91 Mobile Safari/537.36":
        ("Linux", "Chrome", "68.0.3440.91", "Webkit", "537.36", "Android", True),
    "Dalvik/2.2.0 (Linux; U; Android 6.0.1; ZN-A7 Build/MXB31K)": ("Linux", "Unknown", None, "Unknown", None, "Android", True),
    "Mozilla/5.0 (iPhone; CPU iPhone OS 12_1 like Mac OS X) AppleWebKit/605.1.15 (KHTML, like Gecko) Version/12.0 Mobile/15E148 Safari/604.1":
        ("iPhone OS 12.1", "Safari", "12.0", "Webkit", "605.1.15", "iPhone", True),
    "Mozilla/5.0 (iPad; CPU OS 10_3_3 like Mac OS X) AppleWebKit/603.3.8 (KHTML, like Gecko) Version/10.0 Mobile/14G60 Safari/602.1":
        ("iPad OS 10.3", "Safari", "10.0", "Webkit", "603.3.8", "iPad", True),
    "Mozilla/5.0 (iPod touch; CPU iPhone OS 9_3_5 like Mac OS X) AppleWebKit/601.1.46 (KHTML, like Gecko) Mobile/13G36":
        ("Unknown", "Unknown", None, "Webkit", "601.1.46", "iPod", True),
    "Mozilla/5.0 (compatible; MSIE 10.0; Windows Phone 8.0; Trident/6.0; IEMobile/10.0; ARM; Touch)":
        ("Windows Phone", "IEMobile", "10.0", "MSIE", "10.0", "Windows Phone", True),
    "Mozilla/5.0 (BlackBerry; U; BlackBerry 9900; en) AppleWebKit/534.11+ (KHTML, like Gecko) Version/7.1.0.346 Mobile Safari/534.11+":
        ("BlackBerry OS", "Safari", "7.1.0.346", "Webkit", "534.11", "Blackberry", True),
    "Nokia6600/1.0 (4.09.1) SymbianOS/7.0s Series60/2.0 Profile/MIDP-2.0 Configuration/CLDC-1.0":
        ("Symbian OS", "Unknown", None, "MIDP", "2.0", "Symbian", True),
    "Mozilla/5.0 (PLAYSTATION 3; 4.81)": ("Playstation 3", "PS3", "4.81", "Unknown", None, "Playstation", False),
    "Mozilla/5.0 (PlayStation Portable); 2.00)": ("Playstation Portable", "PSP", "2.00", "Unknown", None, "Playstation", True),
    "Opera/9.00 (Nintendo Wii; U; ; 1309-9; en)": ("Wii", "Opera", "9.00", "Unknown", None, "Wii", False),
    "Opera/9.80 (Windows NT 6.1; U; en) Presto/2.10.289 Version/12.02": ("Windows 7", "Opera", "9.80", "Presto", "2.10.289", "Windows", False),
    "Mozilla/5.0 (X11; U; Linux i686; en-US) Konqueror/4.5 (like Gecko)": ("Linux", "Konqueror", "4.5", "Konqueror", "4.5", "Linux", False),
    "Mozilla/5.0 (Windows NT 6.3; WOW64; Trident/7.0; rv:11.0) like Gecko": ("Windows 7", "Unknown", None, "Gecko", None, "Windows", False),
    "Java/1.8.0_151": ("Unknown", "Unknown", None, "Unknown", None, "Java", False),
    "Java 1.6.0_26": ("Java 1.6.0_26", "Unknown", None, "Unknown", None, "Java", False),
    "Darwin/17.5.0 CFNetwork/897.15": ("Darwin", "Unknown", None, "Unknown", None, "Mac", False),
    "Apache-HttpClient/4.5.3 (Java/1.8.0_151)": ("Unknown", "Apache HTTP Client", "4.5.3", "Unknown", None, "Java", False),
    "okhttp/3.10.0": ("Unknown", "Unknown", None, "Unknown", None, "Unknown", False),
    "-": ("Unknown", "Unknown", None, "Unknown", None, "Unknown", False),
    "": ("Unknown", "Unknown", None, "Unknown", None, "Unknown", False),
    None: ("Unknown", "Unknown", None, "Unknown", None, "Unknown", False),
    # made up for this test
    "Mozilla/5.0 (X11; U; Linux x86_64) Thunderbird/60.1": ("Linux", "Thunderbird", "60.1", "Unknown", None, "Linux", False),
    "Mozilla/5.0 (X11; Linux) KHTML/4.5 (like Gecko) Konqueror/4.4": ("Linux", "Konqueror", "4.4", "KHTML", "4.5", "Linux", False),
    "AdobeAir/3.1 Windows": ("Adobe Air 3.1", "Yammer Desktop", "3.1", "Unknown", None, "Windows", False),
    "Yammer 4.2.1 (iPhone; iPhone OS 6_1)": ("iPhone OS 6.1", "Yammer Mobile", "4.2.1", "Unknown", None, "iPhone", True),
    "BlackBerry9700/5.0.0.351 Profile/MIDP-2.1": ("BlackBerry OS", "Blackberry", "5.0.0.351", "MIDP", "2.1", "Blackberry", True),
    "Lotus-Notes/8.5 (Windows NT 5.1)": ("Windows XP", "Lotus", "8.5", "Unknown", None, "Windows", False),
    "Gabble/1.4": ("Unknown", "Gabble", "1.4", "Unknown", None, "Unknown", False),
    "Microsoft Outlook 14.0": ("Unknown", "Outlook", "14.0", "Unknown", None, "Unknown", False),
    "NETSCAPE/7.1 (WINDOWS CE)": ("Windows Phone", "Netscape", "7.1", "Unknown", None, "Windows Phone", True),
    "SeaMonkey/2.49 (Macintosh; Mac OS X 10.9)": ("OS X 10.9", "Seamonkey", "2.49", "Unknown", None, "Mac", False),
    "Evolution/3.28 (Linux)": ("Linux", "Evolution", "3.28", "Unknown", None, "Linux", False),
}


def test_labels_and_versions(spark):
    df = spark.createDataFrame([(a,) for a in EXPECTED], "user_agent string")
    got = {r["user_agent"]: tuple(r[c] for c in P.DEVICE_COLUMNS) for r in DV.with_device_columns(df, "user_agent").collect()}
    assert got == EXPECTED


def test_os_counts_cover_every_line(spark, small_dir):
    lines = spark.read.parquet(os.path.join(small_dir, "access_lines.parquet"))
    assert P.os_counts(lines).agg({"requests": "sum"}).first()[0] == lines.count()


def test_region_device_law(spark, small_dir):
    from kestrel.plans import weblog as W

    daily = P.region_device_daily_job(spark, small_dir)
    per_region = {(r["date"], r["region"]): r["n"] for r in daily.groupBy("date", "region").agg({"requests": "sum"}).withColumnRenamed("sum(requests)", "n").collect()}
    clean = {(r["date"], r["region"]): r["count"] for r in W.clean_job(spark, small_dir).groupBy("date", "region").count().collect()}
    assert per_region == clean


@pytest.mark.parametrize("job,sql,tables", [
    (P.os_counts_job, P.OS_COUNTS_SQL, ["access_lines"]),
    (P.region_device_daily_job, P.REGION_DEVICE_DAILY_SQL, ["access_lines", "ip_ranges", "region_codes"]),
], ids=["os_counts", "region_device_daily"])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, tables, folder):
    from conftest import duck_rows, rows_of

    d = os.path.join(data_root, folder)
    got = job(spark, d)
    assert rows_of(got) == duck_rows(sql, d, tables, got.columns)
