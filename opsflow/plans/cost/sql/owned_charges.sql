SELECT *,
       coalesce(nullif([e.value FOR e IN labels IF e.key = 'team'][1], ''), 'unallocated') AS team,
       coalesce(nullif([e.value FOR e IN labels IF e.key = 'product'][1], ''), 'unallocated') AS product
FROM billing_export
