"""Data quality checks. Parquet enforces no constraints, so each job reports the violations."""

from flightmart.quality.calendar import (
    calendar_attribute_conflicts,
    calendar_hierarchy_breaks,
    validate_calendar,
)
from flightmart.quality.feeds import (
    check_rule_violations,
    key_collisions,
    missing_required_values,
    oversized_submissions,
)
from flightmart.quality.plausibility import implausible_flights
from flightmart.quality.warehouse import (
    audit_stored_star,
    constraint_report,
    fact_key_violations,
    reconcile_bookings,
    source_orphans,
    source_rule_report,
)

__all__ = [
    "audit_stored_star",
    "calendar_attribute_conflicts",
    "calendar_hierarchy_breaks",
    "check_rule_violations",
    "constraint_report",
    "fact_key_violations",
    "implausible_flights",
    "key_collisions",
    "missing_required_values",
    "oversized_submissions",
    "reconcile_bookings",
    "source_orphans",
    "source_rule_report",
    "validate_calendar",
]
