"""Storage-agnostic DataFrame transformations.

Sanctions list: ``landing``, ``load_checks``, ``entities``, ``change_log``, ``time_travel``.
Name matching: ``similarity_join`` (using ``signatures`` and ``candidates``) underlies ``screening``, ``blocking``,
``respelling``, ``search`` and ``resolution``; ``token_matching`` and ``memos`` match on whole tokens.
Customers, alerts and payments: ``customers``, ``identity``, ``alert_reports``, ``payments``, ``payment_profiles``.
Skew-tolerant utilities: ``joins``, ``ranking``, ``graphs``.
"""
