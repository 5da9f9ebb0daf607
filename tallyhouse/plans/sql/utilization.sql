-- In whole cents, because dividing decimals gives a double.
(
    sign(credit_limit)
    * ((20000 * (100 * debt)::HUGEINT + abs(100 * credit_limit)::HUGEINT)
        // nullif(2 * abs(100 * credit_limit)::HUGEINT, 0))
)::DECIMAL(30, 0) * 0.01
