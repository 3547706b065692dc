"""Fixed word lists used as defaults."""

from __future__ import annotations

# Built-in English stop words: common function words and contractions, plus web fragments.
# Negations (no, not, nor) are left out on purpose so that "not good" keeps its meaning.
BUILTIN_STOPWORDS = (
    "a about above after again against all am an and any are as at be because been before "
    "being below between both but by can could did do does doing down during each few for "
    "from further had has have having he her here hers herself him himself his how i if in "
    "into is it its itself just me more most my myself now of off on once only or other our "
    "ours ourselves out over own same she should so some such than that the their theirs "
    "them themselves then there these they this those through to too under until up very "
    "was we were what when where which while who whom why will with would you your yours "
    "yourself yourselves i'm i've i'd i'll you're you've you'd you'll he's she's it's we're "
    "we've they're they've that's there's what's let's also us get got may might must shall "
    "http https www com"
).split()

# Emoji accepted when a whitespace token equals one of them exactly (besides the code point ranges):
# heart, black circle, victory hand, snowflake, heart with variation selector, airplane, star,
# watch, scissors, victory hand with variation selector, eight-pointed star, dagger.
EMOJI_SYMBOLS = (
    "❤", "●", "✌", "❄", "❤️", "✈",
    "⭐", "⌚", "✂", "✌️", "✴", "†",
)
# A token is an emoji when its first code point lies in one of these ranges.
EMOJI_START = r"^[\x{1F300}-\x{1F64F}\x{1F680}-\x{1F6FF}\x{2600}-\x{26FF}]"

# Emoticons that count as words when a sentence is embedded.
EMOTICON_WORDS = (":)", ":(", ")-:", ":-)", "(:", "):")
# A token made only of letters, digits, _ and - counts as a word when a sentence is embedded.
EMBED_WORD = r"^[\p{L}\p{Nd}_-]+$"

# Default sentiment seeds.
POSITIVE_SEEDS = ("love", "like", "great", ":)", "best")
NEGATIVE_SEEDS = ("horrible", "sad", "hate", "bad", "terrible")
DEFAULT_CONCEPTS = {"positive": POSITIVE_SEEDS, "negative": NEGATIVE_SEEDS}
