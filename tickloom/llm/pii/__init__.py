"""Replace PII and secrets with realistic surrogates, using built-in Spark functions.

`detection` finds mentions and resolves them to entities, `surrogates` generates keyed replacement candidates, and
`replacement` resolves collisions and rewrites the texts.
"""
