"""Regular expressions, word lists and constants shared by the cleaners.

All patterns are Java regular expressions, as Spark evaluates them.  Every
match is deleted, never replaced by a space, so ``break-in`` becomes ``breakin``.
"""

# White space as Python's ``str.isspace`` defines it: tab to carriage return,
# U+001C to U+001F, space, U+0085 and every Unicode separator (Zs, Zl, Zp).
# Written as the body of a character class so it can be negated or extended.
WS = r"\t-\r\x1c-\x20\x85\p{Z}"

# A run of non-white-space characters (a token for whitespace splitting).
NON_WS_RUN = "[^" + WS + "]+"

# Leading dateline such as "OSLO (Reuters) - ".  The place part is ASCII letters
# in either case (plus the four non-ASCII letters that case-fold onto ASCII
# letters: U+0130, U+0131, U+017F, U+212A) or white space; the agency matches
# in any letter case.
DATELINE = (
    r"^[A-Za-z\u0130\u0131\u017F\u212A" + WS + r"]+ "
    r"\((?iu:reuters|ap|afp)\)[" + WS + r"]*-[" + WS + r"]*"
)

# Loose URL rule of the news cleaner: "http" or "www" followed by non-space.
URL_LOOSE = "(?:http|www)" + NON_WS_RUN

# Scheme URL rule of the email cleaner and the URL counter (case-sensitive).
URL_SCHEME = "https?://" + NON_WS_RUN

# Markup within one line (news): shortest run without a line feed.
TAG_LINE = r"<[^\n]*?>"

# Markup across lines (email): one or more characters other than '>'.
TAG_SPAN = r"<[^>]+>"

# The 32 ASCII punctuation characters and the digits 0-9.
PUNCT_DIGITS = r"[\x21-\x40\x5B-\x60\x7B-\x7E]"

# Everything that is not an ASCII letter or white space.
NOT_LETTER_OR_WS = "[^A-Za-z" + WS + "]"

# Everything that is not a lower-case ASCII letter or white space.
NOT_LOWER_OR_WS = "[^a-z" + WS + "]"

# Six fused words that the email tokenizer splits in two:
# cannot -> can not, gimme -> gim me, gonna -> gon na, gotta -> got ta,
# lemme -> lem me, wanna -> wan na.  The match is the first half only, so the
# replacement "$1 " inserts the split point.
FUSED_WORD_HEAD = (
    r"\b(can(?=not\b)|gim(?=me\b)|gon(?=na\b)|got(?=ta\b)|lem(?=me\b)|wan(?=na\b))"
)

# Vectorizer tokens: maximal runs of two or more letters, digits or '_'.
VECTORIZER_TOKEN = r"[\p{L}\p{N}_]{2,}"

# Urgency keywords of the phishing signals, matched as substrings in any case.
URGENCY_KEYWORDS = (
    "urgent", "verify", "account", "bank", "suspend", "immediate", "security", "login",
)
URGENCY = "(?iu)(?:" + "|".join(URGENCY_KEYWORDS) + ")"

# Characters with the Unicode Uppercase property.
UPPERCASE_CHAR = r"\p{IsUppercase}"

# English stop words of the NLTK list, in its own order, without the entries
# that hold an apostrophe (cleaning deletes apostrophes first, so those can
# never match).  153 words.
ENGLISH_STOP_WORDS = (
    "i me my myself we our ours ourselves you your yours yourself yourselves "
    "he him his himself she her hers herself it its itself they them their "
    "theirs themselves what which who whom this that these those am is are was "
    "were be been being have has had having do does did doing a an the and but "
    "if or because as until while of at by for with about against between into "
    "through during before after above below to from up down in out on off "
    "over under again further then once here there when where why how all any "
    "both each few more most other some such no nor not only own same so than "
    "too very s t can will just don should now d ll m o re ve y ain aren couldn "
    "didn doesn hadn hasn haven isn ma mightn mustn needn shan shouldn wasn "
    "weren won wouldn"
).split()

# Values that a CSV reader should treat as missing, besides the empty field.
NA_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)
