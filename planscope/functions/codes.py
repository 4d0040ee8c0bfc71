"""Code values of the plan-search service that the jobs match exactly."""

# Benefit types of the mental-health and substance-use services.
MENTAL_HEALTH_TYPES = (
    "MENTAL_BEHAVIORAL_HEALTH_INPATIENT_SERVICES",
    "MENTAL_BEHAVIORAL_HEALTH_OUTPATIENT_SERVICES",
    "SUBSTANCE_ABUSE_DISORDER_INPATIENT_SERVICES",
    "SUBSTANCE_ABUSE_DISORDER_OUTPATIENT_SERVICES",
)
MH_INPATIENT, MH_OUTPATIENT, SUD_INPATIENT, SUD_OUTPATIENT = MENTAL_HEALTH_TYPES
PRIMARY_CARE = "PRIMARY_CARE_VISIT_TO_TREAT_AN_INJURY_OR_ILLNESS"

# Standardized plan designs.
STANDARD_DESIGNS = ("DESIGN1", "DESIGN2", "DESIGN3", "DESIGN4", "DESIGN5")

# Network tiers and display text as the service writes them.
IN_NETWORK = "In-Network"
OUT_OF_NETWORK = "Out-of-Network"
NOT_COVERED = "Not Covered"

# Deductible types and family-cost values.
COMBINED_DEDUCTIBLE = "Combined Medical and Drug EHB Deductible"
MEDICAL_DEDUCTIBLE = "Medical EHB Deductible"
DRUG_DEDUCTIBLE = "Drug EHB Deductible"
INDIVIDUAL, FAMILY = "Individual", "Family"

# Metal levels.
METAL_LEVELS = ("Bronze", "Expanded Bronze", "Silver", "Gold", "Platinum", "Catastrophic")
SILVER = "Silver"
