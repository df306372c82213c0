"""Grammar for abusive clauses, implemented as a cascade of five transducers over word roles."""

from enum import IntEnum
from functools import reduce

from venueloom.llm.transducers import Arc, Transducer

Role = IntEnum(
    "Role",
    "PLAIN INSULT INTENSIFIER INTENT VIOLENCE THREAT TARGET NEGATION REPORT QUOTE PAUSE STOP",
    start=0,
)
ATTACK_ROLES = (Role.INSULT, Role.THREAT)
CLAUSE_END_ROLES = (Role.PAUSE, Role.STOP)

# Words and punctuation by role, in English, German, French and Spanish. More insults can be learned.
ROLE_LEXICON = {
    Role.INSULT: """
        asshole bastard bitch clown cretin disgusting dumbass idiot idiots imbecile jerk loser
        losers moron morons pathetic scum scumbag stupid trash worthless
        abschaum arschloch dummkopf trottel vollidiot
        abruti connard crétin imbécile salaud
        cabrón estúpido gilipollas idiota imbécil""",
    Role.INTENSIFIER: """
        absolute complete damn fucking such total utter verdammter espèce maldito""",
    Role.INTENT: """
        going gonna i'll i'm shall should we'll will werde werden allons vais vamos voy""",
    Role.VIOLENCE: """
        beat burn hurt kill murder shoot stab strangle
        erschießen töten umbringen frapper tuer golpear matar""",
    Role.TARGET: """
        u you you're your yourself dich dir du euch te toi tu vous eres tú usted""",
    Role.NEGATION: """
        ain't aren't don't hardly isn't never no nobody not wasn't weren't won't wouldn't
        kein keine nicht nie niemals jamais pas nunca""",
    Role.REPORT: """
        alleged called claimed quoted reported said says shouted told wrote
        nannte sagte schrieb dit écrit dijo escribió llamó""",
    Role.QUOTE: '"',
    Role.PAUSE: ", ; : but aber mais pero",
    Role.STOP: ". ! ?",
}

# Number of following words in the scope of a negation or intent marker.
SCOPE_WORDS = 3

# Multipliers that each construction applies to the weight of an attack.
INTENSIFIER_WEIGHT = 1.5
NO_INTENT_WEIGHT = 0.4
NEGATION_WEIGHT = 0.15
REPORTED_SPEECH_WEIGHT = 0.25
TARGETED_WEIGHT = 2.0
UNTARGETED_THREAT_WEIGHT = 0.0


def _update_scope(words_left: int, role: int, trigger: Role) -> int:
    if role == trigger:
        return SCOPE_WORDS
    return 0 if role in CLAUSE_END_ROLES else max(words_left - 1, 0)


def _insult_transition(intensified: bool, role: int) -> Arc:
    """Upweight an insult that directly follows an intensifier."""
    weight = INTENSIFIER_WEIGHT if intensified and role == Role.INSULT else 1.0
    return Arc(role == Role.INTENSIFIER, role, weight)


def _threat_transition(words_left: int, role: int) -> Arc:
    """Relabel a violent verb as a threat, at full weight only in the scope of an intent marker."""
    if role == Role.VIOLENCE:
        return Arc(0, Role.THREAT, 1.0 if words_left else NO_INTENT_WEIGHT)
    return Arc(_update_scope(words_left, role, Role.INTENT), role)


def _negation_transition(words_left: int, role: int) -> Arc:
    """Downweight attacks that closely follow a negation in the same clause."""
    weight = NEGATION_WEIGHT if words_left and role in ATTACK_ROLES else 1.0
    return Arc(_update_scope(words_left, role, Role.NEGATION), role, weight)


def _reported_speech_transition(voice: str, role: int) -> Arc:
    """Downweight attacks after a reporting verb, until the end of the sentence or quotation."""
    transitions = {
        ("own", Role.REPORT): "indirect",
        ("indirect", Role.STOP): "own",
        ("indirect", Role.QUOTE): "quoted",
        ("quoted", Role.QUOTE): "own",
    }
    weight = REPORTED_SPEECH_WEIGHT if voice != "own" and role in ATTACK_ROLES else 1.0
    return Arc(transitions.get((voice, role), voice), role, weight)


def _target_transition(seen: frozenset, role: int) -> Arc:
    """Upweight a completed clause that has a target; without one, it counts only with an insult."""
    if role not in CLAUSE_END_ROLES:
        return Arc(seen | {role} & {Role.TARGET, Role.INSULT}, role)
    weight = (
        TARGETED_WEIGHT
        if Role.TARGET in seen
        else 1.0 if Role.INSULT in seen else UNTARGETED_THREAT_WEIGHT
    )
    return Arc(frozenset(), role, weight)


def build_clause_grammar() -> Transducer:
    """Compose the cascade into a single transducer.

    An attack arc's weight applies to that attack, and a clause-end arc's weight to the whole clause.
    """
    cascade = [
        (False, _insult_transition),
        (0, _threat_transition),
        (0, _negation_transition),
        ("own", _reported_speech_transition),
        (frozenset(), _target_transition),
    ]
    stages = (
        Transducer.from_rule(start_state, transition, len(Role))
        for start_state, transition in cascade
    )
    return reduce(Transducer.compose, stages)
