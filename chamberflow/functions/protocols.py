"""Protocol codes by name, and display labels for reports.

Analyses name a protocol (``"eat"``) or give its code (``2``); an unknown name is an
error rather than an empty result. Report labels default to the study's display names
and can be replaced per call, for example to translate them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, functions as F

from chamberflow.schema import PROTOCOL_LABELS

# Protocol names and their codes, as analyses name them.
PROTOCOL_CODES = {name: code for code, name in PROTOCOL_LABELS.items()}

# Display labels of the codes in reports and charts.
DISPLAY_LABELS = {0: "Normal", 1: "Sleep", 2: "Eating", 3: "Exercise", 4: "REE"}


def protocol_code(protocol: int | str, codes: Mapping[str, int] = PROTOCOL_CODES) -> int:
    """The code of a protocol given by name or code."""
    if isinstance(protocol, bool):
        raise ValueError(f"unknown protocol {protocol!r}")
    if isinstance(protocol, int):
        return protocol
    if protocol in codes:
        return codes[protocol]
    raise ValueError(f"unknown protocol {protocol!r}; expected one of {sorted(codes)} or a code")


def label_column(code: Column, labels: Mapping[int, str] = DISPLAY_LABELS) -> Column:
    """The label of each code from a literal map; NULL for a code without a label."""
    if not labels:
        return F.lit(None).cast("string")
    pairs = [x for k, v in sorted(labels.items()) for x in (F.lit(int(k)), F.lit(str(v)))]
    return F.try_element_at(F.create_map(*pairs), code.cast("int"))
