SELECT month, to_address AS address, sum(value) AS total FROM valued GROUP BY ALL
