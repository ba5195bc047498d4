"""IPv4 address expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ipv4_to_number(ip: Column) -> Column:
    """Numeric value of a dotted-quad address of four octets from 0 to 255; null for anything else."""
    octet = r"(25[0-5]|2[0-4]\d|[01]?\d?\d)"
    parts = [F.substring_index(F.substring_index(ip, ".", i), ".", -1).try_cast("long") for i in (1, 2, 3, 4)]
    return F.when(ip.rlike(rf"^{octet}\.{octet}\.{octet}\.{octet}$"), ((parts[0] * 256 + parts[1]) * 256 + parts[2]) * 256 + parts[3])
