"""Imaging modalities named in a study's title, keywords and intervention names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Modality patterns (Java regex): \b is a word boundary, (?i:...) ignores case,
# elsewhere case matters. PET/CT is tested first and its matches are blanked
# out before the other three are tested, so "PET/CT" is not also PET or CT.
PET_CT = r"\bPET\s*[/-]?\s*CT\b"
PET = r"\bPET\b|(?i:positron emission tomography)"
MRI = r"\bMRI\b|(?i:magnetic resonance)"
OTHER = r"\b(CT|SPECT)\b|(?i:computed tomography|ultrasound|scintigraphy)"

MODALITIES = ["PET/CT", "PET", "MRI", "OTHER"]


def modality_flags(text: Column) -> dict[str, Column]:
    """Boolean columns pet_ct, pet, mri, other for one text column."""
    rest = F.regexp_replace(text, PET_CT, " ")
    return {
        "pet_ct": F.coalesce(text.rlike(PET_CT), F.lit(False)),
        "pet": F.coalesce(rest.rlike(PET), F.lit(False)),
        "mri": F.coalesce(rest.rlike(MRI), F.lit(False)),
        "other": F.coalesce(rest.rlike(OTHER), F.lit(False)),
    }
