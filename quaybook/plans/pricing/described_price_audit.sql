SELECT jr_jh, jr_desc, jr_oscostamt, quantity_value, price_value,
       round(quantity_value * price_value, 4)::DECIMAL(38, 4) AS described_amount,
       abs(jr_oscostamt) - described_amount AS difference
FROM job_charge JOIN ${described_numbers} USING (jr_desc)
WHERE jr_oscostamt <> 0 AND abs(difference) > 1 AND abs(difference) > 0.01 * described_amount
