"""Business vocabulary and thresholds of the lead-onboarding funnel.

Every operator takes a :class:`FunnelSpec` (or uses :data:`DEFAULT_SPEC`). The values
become literals in the Spark plan, so changing the vocabulary never needs new code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The eight lead stages, earliest to latest. stage_index is the position in this list.
LEAD_STAGES = (
    "Fresh",
    "Follow Up",
    "Incomplete Lead",
    "Document Invalid",
    "Rejected",
    "Closed",
    "Registration Requested",
    "Registered",
)

# The six onboarding documents, as canonical column names.
DOCUMENT_COLUMNS = (
    "doc_id_front",
    "doc_id_back",
    "doc_tax_card",
    "doc_education",
    "doc_bank",
    "doc_photo",
)

# Landed sheet header text -> canonical column name. The two dial headers carry the
# month name ("Jul Auto dials", "Jul Manual Dials") and are resolved separately.
HEADER_MAP = {
    "Lead ID": "lead_id",
    "Source": "source",
    "Source Campaign": "campaign",
    "Month": "month",
    "Created Date": "created_date",
    "RM Assign Date": "rm_assign_date",
    "Lead Stage": "lead_stage",
    "Dialer Disposition": "disposition",
    "Dialer Sub Disposition": "sub_disposition",
    "Total Talk Time on Lead (secs)": "talk_time",
    "RM Name": "rm_name",
    "RM Employee Code": "rm_code",
    "Allocation Type": "allocation_type",
    "ID Front": "doc_id_front",
    "ID Back": "doc_id_back",
    "Tax Card": "doc_tax_card",
    "Education Detail": "doc_education",
    "Bank Detail": "doc_bank",
    "Photo": "doc_photo",
    "Remarks": "remarks",
}

# Month-specific dial headers follow the month's name: "Jul Auto dials", "Jul Manual Dials".
DIAL_HEADERS = {"auto_dials": "Auto dials", "manual_dials": "Manual Dials"}
DIAL_HEADER_PATTERNS = {
    "auto_dials": r"^[A-Z][a-z]{2} Auto dials$",
    "manual_dials": r"^[A-Z][a-z]{2} Manual Dials$",
}

# Calendar order of the three-letter English month labels.
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

# Labels of the seven funnel steps, in order.
FUNNEL_STEPS = (
    "Total Leads",
    "RM Assigned",
    "Connected",
    "Any Document",
    "All Documents",
    "Registration Requested+",
    "Registered",
)

# Tokens that mean "no assign date" in the raw-text rule for unassigned leads.
BLANK_ASSIGN_TOKENS = ("nan", "NaT", "None", "null", "na", "0")

# Cell texts read as null when landed sheets arrive as CSV.
CSV_NULL_TOKENS = ("", "NA", "N/A", "null", "None", "NaN", "nan", "n/a", "#N/A")


@dataclass(frozen=True)
class FunnelSpec:
    """Vocabulary and thresholds shared by all operators."""

    stages: tuple[str, ...] = LEAD_STAGES
    registered_stage: str = "Registered"
    requested_stages: tuple[str, ...] = ("Registration Requested", "Registered")
    invalid_stage: str = "Document Invalid"
    rejected_stage: str = "Rejected"
    incomplete_stage: str = "Incomplete Lead"
    document_columns: tuple[str, ...] = DOCUMENT_COLUMNS
    uploaded_value: str = "Uploaded"
    connected_values: tuple[str, ...] = ("Connected", "Converted")
    untagged_label: str = "(untagged)"
    never_dialed_label: str = "Never Dialed"
    unknown_label: str = "(unknown)"
    other_bucket: str = "other"
    friction_buckets: tuple[str, ...] = ("not_interested", "busy", "dnp", "follow_up")
    # Right-closed talk bands: 0 -> none, (0,60], (60,180], (180,600], above.
    talk_band_edges: tuple[float, ...] = (60.0, 180.0, 600.0)
    talk_band_labels: tuple[str, ...] = ("none", "0-1min", "1-3min", "3-10min", "10min+")
    default_target: int = 4000
    wilson_z: float = 1.645
    numeric_features: tuple[str, ...] = ("talk_time", "auto_dials", "manual_dials", "is_connected")
    categorical_features: tuple[str, ...] = (
        "source",
        "campaign",
        "allocation_type",
        "disposition",
        "sub_bucket",
    )
    cv_folds: int = 5
    seed: int = 42
    auc_margin: float = 0.02
    risk_high: float = 0.40
    risk_medium: float = 0.15
    verdict_over: float = 1.10
    verdict_under: float = 0.90
    forecast_draws: int = 2000
    forecast_confidence: float = 0.90
    blank_assign_tokens: tuple[str, ...] = BLANK_ASSIGN_TOKENS
    header_map: dict = field(default_factory=lambda: dict(HEADER_MAP))


DEFAULT_SPEC = FunnelSpec()
