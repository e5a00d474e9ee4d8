"""Default stop words, used when no custom list is provided."""

# Common Arabic function words, one category per line: prepositions, adverbs of time and place,
# conjunctions, particles, pronouns, demonstratives, relatives, auxiliaries and quantifiers.
ARABIC_STOP_WORDS = tuple("""
    في من إلى على عن مع حتى منذ لدى
    بين عند قبل بعد فوق تحت حول خلال حيث هنا هناك
    أو ثم لكن بل أم إذا إذ لو كما لأن
    أن إن لا لم لن ما قد لقد سوف هل إلا
    هو هي هم هن هما أنا نحن أنت أنتم
    هذا هذه هذان هؤلاء ذلك تلك أولئك
    الذي التي الذين اللذان اللاتي
    كان كانت كانوا يكون تكون ليس
    كل بعض غير أي جميع
    """.split())
