"""Tokens, codes and constants that decide how a swipe is billed.

All of them are inputs of the billing operators; ``DEFAULT_RULES`` holds the values
the price sheets and card-holder records of this deployment use.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class BillingRules:
    # Weekday cells of the price sheet, Sunday (0) to Saturday (6): the Hebrew
    # letters alef, bet, gimel, dalet, he, vav and shin, each followed by an
    # ASCII apostrophe.
    weekday_tokens: tuple[str, ...] = ("א'", "ב'", "ג'", "ד'", "ה'", "ו'", "ש'")
    # Yes and no cells of the price sheet flags ("ken" and "lo").
    yes_token: str = "כן"
    no_token: str = "לא"
    # Marker of a vegetarian statement line, and of standing orders in the roster.
    yes_marker: str = "כן"
    # Marker of an income-category total row in the account totals ("sakh hakol").
    total_marker: str = 'סה"כ'
    # Day cell of a meal's subtotal row in the meal totals.
    meal_total_day: str = "== Total =="
    # Meal and income labels: an ASCII apostrophe becomes the Hebrew geresh U+05F3.
    apostrophe: str = "'"
    geresh: str = "׳"
    # Card-holder codes.
    vegetarian_code: str = "1"
    youth_code: str = "1"
    special_code: str = "2"
    standing_order_code: str = "2"
    # Standing orders are not charged on Friday after 15:00 nor on Saturday.
    friday: int = 5
    saturday: int = 6
    standing_order_cutoff_min: int = 15 * 60


DEFAULT_RULES = BillingRules()
