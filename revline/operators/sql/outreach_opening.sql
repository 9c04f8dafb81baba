-- uses: outreach_opening_text
select account_id, opening from outreach_opening_text
