"""Vocabularies of the registry forms.

These values must equal the labels the clinic's forms produce, so they are
kept here as plain data, in the forms' own (Spanish) wording.  Matching is
exact and accents are precomposed.
"""

# Sex: closed vocabulary relabelled to English.
SEX_LABELS = {"Hombre": "Male", "Mujer": "Female"}

# Education: recodes of form answers, then the eight ordered levels.
EDUCATION_RECODE = {
    "No sabe leer ni escribir": "Analfabeto",
    "Secundarios (ESO, BUP, COU, etc)": "Secundarios",
    "FP (grado medio o superior)": "Formacion profesional",
    "Universidad": "Universitarios",
    "Otro": "Otros",
}
EDUCATION_LEVELS = (
    "Otros",
    "Analfabeto",
    "Primarios incompletos",
    "Primarios completos",
    "Secundarios",
    "Formacion profesional",
    "Universitarios",
    "Doctorado",
)

# Employment status at onset: recodes; the vocabulary is open.
EMPLOYMENT_RECODE = {
    "Parado": "En paro (sin subsidio)",
    "Parado con subsidio | Prestación": "En paro (con subsidio)",
    "Incapacitado (o con invalidez permanente)": "Incapacitado",
    "Otra": "Otros",
}

# C9orf72 and SOD1 study results: closed vocabulary.
ALTERED = "Alterado"
GENE_RESULT_LEVELS = ("Normal", ALTERED)

# Municipality repairs of exact names.  The last three keys are mis-encoded
# copies of accented names; two of them hold an invisible U+008D character.
MUNICIPALITY_RECODE = {
    "FERROL (2)": "FERROL",
    "MOLÃƒÂ\u008d D'AVALL": "MOLI D'AVALL",
    "PRAT DE LLOBREGAT": "EL PRAT DE LLOBREGAT",
    "SANT JOAN DE VILATORRSANT JOAN DE VILASANT JOAN DE VILATORRADATORRADAADA": "SANT JOAN DE VILATORRADA",
    "SANT SADURNÃ\u008d D'ANOIA": "SANT SADURNI D'ANOIA",
    "SANT LLORENÃƒÆ’Ã¢â‚¬Â¡ D'HORTONS": "SANT LLORENÇ D'HORTONS",
}

# Cognitive study results: recodes, then seven closed classes.
COGNITION_RECODE = {
    "Deterioro Cognitivo Leve cognitivo (DCL cognitivo)": "DCL-Cognitivo",
    "Deterioro Cognitivo Leve conductual (DCL conductual)": "DCL-Conductual",
    "Deterioro Cognitivo Leve mixto (DCL mixto)": "DCL-Mixto",
    "Demencia frontotemporal": "DFT",
    "Demencia tipo alzheimer": "DTA",
}
COGNITION_LEVELS = ("Otros", "Normal", "DCL-Cognitivo", "DCL-Conductual", "DCL-Mixto", "DTA", "DFT")

# Phenotype at diagnosis and at death: long labels to short codes; open.
PHENOTYPE_RECODE = {
    "Atrofia Muscular Progresiva (AMP)": "AMP",
    "Esclerosis Lateral Primaria (ELP)": "ELP",
    "Parálisis bulbar progresiva": "PBP",
    "Flail arm": "Flail-Arm",
    "Flail leg": "Flail-Leg",
    "Hemipléjica (Mills)": "Hemiplejica",
    "Monomiélica": "Monomielica",
    "Pseudopolineurítica": "Pseudopolineuritica",
}

# Dysphagia: recodes, then four closed classes.
DYSPHAGIA_RECODE = {
    "Sí sólidos": "Solidos",
    "Sí líquidos": "Liquidos",
    "Sí líquidos y sólidos": "Mixta",
}
DYSPHAGIA_LEVELS = ("No", "Solidos", "Liquidos", "Mixta")

# Feeding-tube (PEG) use: recodes, then four ordered levels.
PEG_USAGE_RECODE = {
    "HidratacionMeditacion": "Hidratacion + Medicacion",
    "HidratacionMedicaciónNutricionParcial": "Hidratacion + Medicacion + Nutricion parcial",
    "NutricionCompleta": "Nutricion completa",
}
PEG_USAGE_LEVELS = (
    "Hidratacion",
    "Hidratacion + Medicacion",
    "Hidratacion + Medicacion + Nutricion parcial",
    "Nutricion completa",
)

# Onset classifications over the '@'-separated onset distribution field.
# Each rule is (parts equal to one of, part contains regex, label); the first
# rule met by any part wins.
ONSET_PATTERN_RULES = (
    (("MMSS", "EESS"), None, "MMSS"),
    (("MMII", "EEII"), None, "MMII"),
    (("AMBAS", "MMSS Y MMII", "AMBAS IZQUIERDA"), "GENERALIZAD[OA]", "MMSS+MMII"),
    (("BULBAR",), None, "Bulbar"),
    ((), "RESPIRATORI[OA]", "Respiratoria"),
)
ONSET_PATTERN_LEVELS = ("Bulbar", "Respiratoria", "MMSS", "MMII", "MMSS+MMII")

NEURON_INVOLVEMENT_RULES = (
    (("BMN",), None, "MNS+MNI"),
    (("UMN->BMN", "UMN"), None, "MNS"),
    (("LMN",), None, "MNI"),
)
NEURON_INVOLVEMENT_LEVELS = ("MNS", "MNI", "MNS+MNI")

NEURON_PREDOMINANCE_RULES = (
    (("PREDOMINIO UMN",), None, "MNS"),
    (("PREDOMINIO LMN",), None, "MNI"),
    (
        ("NINGUN PREDOMINIO", "NINGUN PREDOMINIO+EXTRAPIRAMIDAL", "PREDOMINIO LMN EN MMSS y PREDOMINIO UMN EN MMSS"),
        None,
        "Ninguno",
    ),
    (("UMN",), None, "MNS"),
    (("LMN",), None, "MNI"),
)
NEURON_PREDOMINANCE_LEVELS = ("Ninguno", "MNS", "MNI")

# Keywords of the free-text genetics notes, as whole-word regexes.
WORD_ATXN2 = "ATXN2"
WORD_KENNEDY = "KENNEDY"
WORD_NORMAL = "NORMAL"
WORD_INTERMEDIATE = "INTERMEDI[AO]?"
WORD_POSITIVE = "POSITIVO"

# Texts that a device writes for a reading below its measuring threshold.
THRESHOLD_TEXTS = {"pcf": "<60", "pim": "<60", "sao2_media": "<90"}
