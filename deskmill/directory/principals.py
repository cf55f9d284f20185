"""The ``principal_type`` codes used by jobs. The remaining codes are tenants and services."""

GROUP = 1
USER = 2
ASSISTANT = 7
DEPARTMENT = 11
PERSON = 13

PERSON_TYPES = [USER, PERSON]
GROUP_TYPES = [GROUP, DEPARTMENT]

# Sentinel that clients send when they have no principal id.
NO_PRINCIPAL = 0
