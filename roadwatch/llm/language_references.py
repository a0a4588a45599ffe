"""The usual make-up of good prose: shares of character classes, and of each language's own common words.

Averages over texts labelled good, every text counting the same: 200 for each
language, the first by id of a corpus in English, French, German and Spanish.
They stay the same whatever table is judged.
"""

# By language: shares of the character classes in the order of ``quality.CLASSES``, then other ASCII and other characters; shares of words.
REFERENCES = {
    "de": ([0.1537, 0.0, 0.0006, 0.0228, 0.0134, 0.771, 0.0001, 0.0384],
           {"der": 0.0503, "die": 0.0302, "und": 0.0225, "in": 0.0168, "den": 0.0128, "von": 0.0116, "zu": 0.0101, "das": 0.0088, "mit": 0.0085, "sich": 0.0074, "des": 0.0073, "auf": 0.0062, "für": 0.0061, "ist": 0.0051, "eine": 0.0050, "nicht": 0.0049, "dem": 0.0047, "im": 0.0044, "ein": 0.0043, "als": 0.0036}),
    "en": ([0.1649, 0.0, 0.0018, 0.0256, 0.0161, 0.7913, 0.0002, 0.0001],
           {"the": 0.0540, "of": 0.0275, "and": 0.0225, "to": 0.0177, "a": 0.0134, "in": 0.0113, "is": 0.0109, "that": 0.0091, "for": 0.0080, "it": 0.0075, "was": 0.0069, "on": 0.0064, "with": 0.0059, "by": 0.0052, "as": 0.0048, "this": 0.0048, "be": 0.0044, "are": 0.0040, "at": 0.0040, "from": 0.0036}),
    "es": ([0.1605, 0.0, 0.0023, 0.0243, 0.0137, 0.7212, 0.0001, 0.078],
           {"de": 0.0529, "la": 0.0276, "que": 0.0231, "el": 0.0164, "en": 0.0129, "y": 0.0114, "los": 0.0103, "las": 0.0102, "se": 0.0082, "del": 0.0070, "un": 0.0069, "por": 0.0067, "para": 0.0057, "con": 0.0053, "su": 0.0050, "no": 0.0050, "una": 0.0048, "al": 0.0043, "es": 0.0039, "lo": 0.0033}),
    "fr": ([0.1651, 0.0, 0.0025, 0.0253, 0.0125, 0.7053, 0.0002, 0.0891],
           {"de": 0.0553, "la": 0.0295, "le": 0.0208, "et": 0.0160, "les": 0.0133, "des": 0.0123, "en": 0.0114, "un": 0.0097, "du": 0.0085, "une": 0.0068, "pour": 0.0064, "que": 0.0061, "est": 0.0057, "dans": 0.0054, "qui": 0.0049, "au": 0.0046, "par": 0.0044, "sur": 0.0042, "pas": 0.0036, "avec": 0.0035}),
}

# For every other language: letters of any script with white space, symbols, digits, stops, other ASCII; the mean of the four.
GENERAL = [0.9736, 0.0, 0.0018, 0.0245, 0.0002]
