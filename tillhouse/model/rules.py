"""Rules for cleaning raw columns and computing derived columns.

There are two rule sets. ``PRIMARY_RULES`` feeds the star schema and all reports. ``ALTERNATE_RULES`` preserves
timestamps, does not fill nulls and recognizes fewer titles. Columns without a rule pass through unchanged.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from tillhouse.functions import amounts, dates, text

DATE_ROLES = ("order", "due", "ship")

# Titles used to infer a customer's gender in each rule set.
PRIMARY_TITLES = {"Male": ("Mr.", "Sr."), "Female": ("Ms.", "Mrs.", "Sra.")}
ALTERNATE_TITLES = {"Male": ("Mr.",), "Female": ("Ms.",)}

# Report placeholders for a missing gender, and for a missing color or size. Saved filters rely on both spellings.
UNKNOWN_GENDER = "Unknown"
UNKNOWN_COLOR_OR_SIZE = "Unkown"


class Rule:
    """A column derived from raw input columns. Without ``compute``, the single input passes through unchanged."""

    def __init__(self, *inputs: str, compute: Callable[..., Column] | None = None):
        self.inputs = inputs
        self._compute = compute

    def column(self) -> Column:
        inputs = [col(name) for name in self.inputs]
        return self._compute(*inputs) if self._compute else inputs[0]


Rules = Mapping[str, Rule]


def color_and_size_fill_rules(placeholder: str = UNKNOWN_COLOR_OR_SIZE) -> Rules:
    return {
        name: Rule(name, compute=lambda value: coalesce(value, lit(placeholder)))
        for name in ("color", "product_size")
    }


def _lead_time_rules(days_between: Callable[[Column, Column], Column]) -> Rules:
    return {
        f"days_to_{role}": Rule("order_date", f"{role}_date", compute=days_between)
        for role in ("ship", "due")
    }


def _date_attribute(attribute: Callable[[Column], Column], time: Column) -> Column:
    return attribute(dates.day_of(time))


def _name_if_ordered(order_id: Column, first: Column, last: Column) -> Column:
    return when(order_id.isNotNull(), text.lenient_full_name(first, last))


DATE_ONLY_RULES: Rules = {
    f"{role}_date": Rule(f"{role}_date", compute=dates.day_of) for role in DATE_ROLES
}

MONTH_START_RULES: Rules = {
    f"{role}_month_start": Rule(f"{role}_date", compute=dates.month_of)
    for role in DATE_ROLES
}

CALENDAR_RULES: Rules = {
    f"{role}_{name}": Rule(f"{role}_date", compute=partial(_date_attribute, attribute))
    for role in DATE_ROLES
    for name, attribute in dates.CALENDAR_ATTRIBUTES.items()
}

DISCOUNT_FLAG_RULES: Rules = {
    "is_discounted": Rule("unit_price_discount", compute=amounts.is_discounted)
}

# The primary rules that depend only on customer or product columns.
ENTITY_RULES: Rules = {
    **color_and_size_fill_rules(),
    "full_name": Rule("first_name", "last_name", compute=text.strict_full_name),
    "gender": Rule(
        "title",
        compute=partial(
            text.gender_from_title, titles=PRIMARY_TITLES, otherwise=UNKNOWN_GENDER
        ),
    ),
}

PRIMARY_RULES: Rules = {
    **DATE_ONLY_RULES,
    **MONTH_START_RULES,
    **CALENDAR_RULES,
    **DISCOUNT_FLAG_RULES,
    **ENTITY_RULES,
    **_lead_time_rules(dates.calendar_days),
    "order_time": Rule("order_date"),
    "line_product_id": Rule("product_id"),
    "product_id": Rule("known_product_id"),
    "price_vs_list": Rule(
        "unit_price", "list_price", compute=amounts.rounded_price_ratio
    ),
}

ALTERNATE_RULES: Rules = {
    **DISCOUNT_FLAG_RULES,
    **_lead_time_rules(dates.elapsed_days),
    "price_vs_list": Rule("unit_price", "list_price", compute=amounts.ratio),
    "full_name": Rule(
        "known_order_id", "first_name", "last_name", compute=_name_if_ordered
    ),
    "gender": Rule(
        "title",
        compute=partial(
            text.gender_from_title, titles=ALTERNATE_TITLES, otherwise=None
        ),
    ),
}
