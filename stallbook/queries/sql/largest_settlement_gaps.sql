SELECT order_id, (row_number() OVER (ORDER BY abs(gap) DESC, order_id))::INTEGER AS gap_rank, report_month,
       order_status, settled_before, cand_buyer_marketplace, gap
FROM (SELECT *, (coalesce(cand_buyer_marketplace, 0) - coalesce(settled_before, 0))::DECIMAL(18, 2) AS gap
      FROM order_settlement_comparison)
WHERE abs(gap) > 1 QUALIFY gap_rank <= 50
